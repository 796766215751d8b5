"""Structured Streaming jobs: raw ingest, staging, the wide table and the star-schema refresh."""
