"""Structured Streaming counterparts of the batch loads, merges and monitors."""
