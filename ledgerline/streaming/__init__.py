"""Structured Streaming loads and the incremental batch load."""
