"""Structured Streaming versions of ingestion, upserts and running aggregates."""
