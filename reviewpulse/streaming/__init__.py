"""Structured Streaming jobs: the same operators, run incrementally from a checkpoint."""
