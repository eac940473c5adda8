"""Feature engineering, data quality checks and statistics for loan records."""
