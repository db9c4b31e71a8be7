"""Column expressions for measures, keys, dates, and CSV and JSON parsing."""
