"""Structured Streaming versions of the cleaning, summary and scoring jobs."""
