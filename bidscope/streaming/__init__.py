"""Structured Streaming versions of the collection and processing jobs."""
