"""Structured Streaming jobs: continuous ingest and a live run metric."""
