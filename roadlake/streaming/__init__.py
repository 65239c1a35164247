"""Structured Streaming jobs that keep lake datasets current as feed pages arrive."""
