"""Compositions of operators: capture to surviving timeouts, ingest runs, reports."""
