"""Column expressions for string parsing, data cleaning, money arithmetic and metric definitions."""
