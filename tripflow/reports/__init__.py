"""Dashboard panels, audits and analyses. Each report takes DataFrames and returns a DataFrame."""
