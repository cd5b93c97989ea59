"""Declared schemas and readers of the fleet tables, ingest jobs with quarantine, and Parquet writers."""
