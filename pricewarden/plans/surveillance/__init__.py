"""The end-to-end pipeline, from table creation to validation."""
