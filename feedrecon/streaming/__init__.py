"""Incremental loading of an inbox with Structured Streaming."""
