"""Structured Streaming jobs over landed poll pages."""
