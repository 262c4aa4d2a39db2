"""Structured Streaming loads of newly arriving landing objects."""
