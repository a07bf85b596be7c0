"""Structured Streaming jobs over recorded responses and landed entries."""
