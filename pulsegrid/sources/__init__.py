"""Readers for tables, files and message topics, in batch and as streams."""
