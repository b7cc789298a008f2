"""Structured Streaming jobs over arriving flight records."""
