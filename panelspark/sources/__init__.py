"""Readers and writers for input tables, delivered files, stored tables and dashboard datasets."""
