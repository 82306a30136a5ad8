"""Structured Streaming versions of the ingest, alignment and dictionary jobs."""
