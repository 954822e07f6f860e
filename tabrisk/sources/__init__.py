"""Readers for files, CSV text and the tables in a data directory."""
