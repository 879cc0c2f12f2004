"""Readers and writers for input tables, CSV and JSON files, and tables maintained by jobs."""
