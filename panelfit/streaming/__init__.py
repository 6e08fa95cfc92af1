"""Structured Streaming jobs over arriving panel publications."""
