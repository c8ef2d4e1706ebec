"""Column expressions: arithmetic, months, code lists, units, locations and royalty formulas."""
