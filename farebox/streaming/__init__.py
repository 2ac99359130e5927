"""Structured Streaming jobs over topics of JSON trip messages."""
