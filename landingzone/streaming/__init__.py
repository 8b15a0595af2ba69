"""Structured Streaming jobs: the summary kept current and grade files loaded as they land."""
