"""Structured Streaming jobs over landed readings."""
