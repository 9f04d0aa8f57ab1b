"""Column expressions for strict JSON parsing, CSV cells, numeric strings and date parts."""
