"""Structured Streaming jobs: incremental ingest, change merging and request counting."""
