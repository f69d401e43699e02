"""Column expressions for rate bands and labels, exact arithmetic, CSV parsing and validation."""
