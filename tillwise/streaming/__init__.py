"""Structured Streaming jobs over landing files, the invoice feed and shop events."""
