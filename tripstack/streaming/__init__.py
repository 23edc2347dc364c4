"""Structured Streaming jobs: layer hops, deduplication, upserts and running aggregates."""
