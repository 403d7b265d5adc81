"""Readers of the raw feeds and master tables, and writers of results."""
