"""Structured Streaming jobs: running totals, ingest, topic readers."""
