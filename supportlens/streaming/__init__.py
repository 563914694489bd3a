"""Structured Streaming jobs: exactly-once landing, upserts and live metrics."""
