"""Structured Streaming versions of the rating feed jobs."""
