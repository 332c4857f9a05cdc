"""Readers for input tables, zip archives, CSV files, feed payloads and the status topic."""
