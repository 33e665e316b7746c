"""Structured Streaming jobs over the behaviour log as it lands in a folder."""
