"""Readers and writers for source tables, delimited files and persisted tables."""
