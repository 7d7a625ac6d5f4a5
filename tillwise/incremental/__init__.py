"""Persisted tables that are updated incrementally from batches of newly posted lines."""
