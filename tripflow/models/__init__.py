"""Models trained on trip and station status data."""
