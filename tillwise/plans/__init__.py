"""Scalable, skew-resistant query plan utilities: ranking, joins and checkpointing."""
