"""Readers and writers for tables, reports, raw exports and their metadata."""
