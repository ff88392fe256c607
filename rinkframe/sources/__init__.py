"""Landed inputs, declared schemas and the Parquet table store."""
