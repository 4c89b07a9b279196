"""Structured Streaming jobs: exactly-once staging ingest and continuously updated aggregates."""
