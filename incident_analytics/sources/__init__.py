"""Readers for stored tables, raw exports and the batch table store."""
