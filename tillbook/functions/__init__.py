"""Column expressions and small helpers shared by the other packages."""
