"""Structured Streaming queries: scoring, decoding to a table, monitoring counts."""
