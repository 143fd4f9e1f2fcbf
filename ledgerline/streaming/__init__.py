"""Structured Streaming versions of the load and its running summaries."""
