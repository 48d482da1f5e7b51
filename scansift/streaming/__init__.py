"""Structured Streaming jobs over the feed of profile reports."""
