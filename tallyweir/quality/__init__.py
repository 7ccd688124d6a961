"""Data quality checks for malformed, missing and duplicate records in the exports."""
