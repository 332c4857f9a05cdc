"""Column expressions for dates and times, geometry, and strict CSV and JSON parsing."""
