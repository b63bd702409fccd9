"""Incrementally maintained reports over Structured Streaming."""
