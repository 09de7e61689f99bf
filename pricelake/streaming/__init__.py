"""Structured Streaming jobs over landed raw lines."""
