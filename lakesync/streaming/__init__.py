"""Structured Streaming jobs over the stream of change rows."""
