"""Sinks for keyed tables (file-backed or in a database) and plain files."""
