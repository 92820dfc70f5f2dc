"""Structured Streaming jobs: ingest, upsert and alerting."""
