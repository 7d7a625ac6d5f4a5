"""Column expressions for dates, money and export fields."""
