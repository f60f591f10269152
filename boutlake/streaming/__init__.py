"""Structured Streaming jobs over arriving odds snapshots."""
