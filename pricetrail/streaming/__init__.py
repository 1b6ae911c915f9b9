"""Structured Streaming jobs: incremental ingestion, streaming aggregates and upserts."""
