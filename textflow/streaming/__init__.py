"""Structured Streaming jobs over message logs and fetched pages."""
