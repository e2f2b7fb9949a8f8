"""Structured Streaming jobs over arriving match lines, pair rows and
rate documents."""
