"""Detect and redact PII. Text is processed only with built-in Spark functions."""
