"""Structured Streaming ingest of landed payload files."""
