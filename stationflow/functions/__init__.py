"""Column expressions for cleaning text, dates, hours and numbers."""
