"""Structured Streaming jobs over the wind message topic."""
