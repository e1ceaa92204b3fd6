"""Structured Streaming jobs: current membership state and order ingest."""
