"""Structured Streaming jobs over order extracts as they land."""
