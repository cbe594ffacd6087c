"""Data quality checks for incoming extracts and the stored warehouse."""
