"""Structured Streaming versions of the running aggregates, de-duplication, ingest and upserts."""
