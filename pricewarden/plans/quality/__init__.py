"""Data quality checks, including the database constraints that Parquet does not enforce."""
