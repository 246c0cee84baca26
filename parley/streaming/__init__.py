"""Structured Streaming jobs: export-file ingest and stream-fed gold and counters."""
