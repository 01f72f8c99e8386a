"""Readers and writers for input tables, posting files, delivered files and stored outputs."""
