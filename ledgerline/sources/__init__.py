"""Declared schemas, readers and sinks of the source extracts."""
