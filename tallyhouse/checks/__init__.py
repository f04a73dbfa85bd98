"""Define and evaluate data quality checks, and persist failed rows."""
