"""Input table definitions, and parsers that turn raw feeds into typed events."""
