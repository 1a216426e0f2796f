"""Data quality checks on the site's tables: a validated snapshot, and audits of issues that affect the reports."""
