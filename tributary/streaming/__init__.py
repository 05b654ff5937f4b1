"""Structured Streaming versions of the ingest and product jobs."""
