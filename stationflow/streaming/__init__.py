"""Structured Streaming jobs: landing ingest, clean merge, change feed."""
