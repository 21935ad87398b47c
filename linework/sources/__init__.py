"""Readers, parsers and writers for the landing tables and their text files."""
