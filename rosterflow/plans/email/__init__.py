"""Email campaign jobs: ingest paginated platform data, attribute opens and clicks, and evaluate mailing lists."""
