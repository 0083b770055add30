"""Batch jobs: each reads from a source, applies operators and writes the result."""
