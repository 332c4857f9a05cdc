"""Structured Streaming jobs over the station-status topic and incoming trip files."""
