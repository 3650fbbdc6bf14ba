"""Column expressions for date arithmetic, statistics and the purchase and spend models."""
