"""Structured Streaming jobs over landed export lines."""
