"""Column expressions: rounding, identifiers, time bounds and JSON."""
