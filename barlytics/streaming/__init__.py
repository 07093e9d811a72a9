"""Structured Streaming jobs: the feed's tables kept current as bars arrive."""
