"""Column expressions for parsing and normalizing vendor value formats."""
