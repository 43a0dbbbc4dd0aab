"""Structured Streaming jobs that run the batch operators incrementally."""
