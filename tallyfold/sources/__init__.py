"""Readers and writers for tables, text files, CSV files and databases."""
