"""Readers for the site's tables, stored email platform API responses and CSV files."""
