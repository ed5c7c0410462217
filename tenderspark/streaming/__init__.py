"""Structured Streaming versions of the import, deduplication, export and monitoring jobs."""
