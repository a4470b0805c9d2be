"""Column expressions for cleaning, parsing and comparing individual values."""
