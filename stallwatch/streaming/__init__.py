"""Structured Streaming: ingest event records as files land, live counts and alerts."""
