"""Column expressions for safe parsing, timestamp and money arithmetic, and retail business rules."""
