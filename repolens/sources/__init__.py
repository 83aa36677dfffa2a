"""Readers and parsers for the export folder's raw tables."""
