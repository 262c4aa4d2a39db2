"""Readers of landing objects and parsers of delimited feeds."""
