"""Column expressions: dates, numbers, formatting and JSON."""
