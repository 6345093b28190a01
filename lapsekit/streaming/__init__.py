"""Structured Streaming jobs: scoring form requests and counting campaign messages."""
