"""Column expressions: parsing, formatting, time, geometry and statistics."""
