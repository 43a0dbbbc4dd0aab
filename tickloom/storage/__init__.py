"""Paths, file formats and tables on the shared file system, with idempotent writes."""
