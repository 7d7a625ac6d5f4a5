"""Batch stages that read and write persisted tables, and the refresh pipeline that runs them."""
