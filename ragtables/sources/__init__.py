"""Readers: the project tables, keyed JSON files and journal-article XML."""
