"""Structured Streaming loaders for crash lines that arrive over time."""
