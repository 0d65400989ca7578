"""Structured Streaming jobs over arriving bureau requests."""
