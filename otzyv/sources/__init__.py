"""Readers of the raw line tables and writers of corpus and dictionary files."""
