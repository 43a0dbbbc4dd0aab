"""Sinks that deliver results to consumers by topic and subscriber."""
