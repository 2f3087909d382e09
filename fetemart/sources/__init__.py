"""Readers for sheet exports and writers for tables, delimited files and databases."""
