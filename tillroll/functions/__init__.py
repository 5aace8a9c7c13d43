"""Column expressions for text, dates and exact money arithmetic."""
