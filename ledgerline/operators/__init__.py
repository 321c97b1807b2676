"""Reusable DataFrame operators: versions, ranks, sequences, checks, table utilities."""
