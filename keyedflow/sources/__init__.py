"""Readers: typed tables, text files, CSV files and queue records."""
