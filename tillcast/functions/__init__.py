"""Column expressions for parsing, date arithmetic, error metrics and the model formula."""
