"""Column expressions for dates, text, numbers and geospatial coordinates."""
