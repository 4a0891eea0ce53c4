"""Column expressions: dates, flight times and distances, numbers, arrays."""
