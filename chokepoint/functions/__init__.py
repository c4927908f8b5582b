"""Column expressions for parsing dates and numbers, normalizing names, and calculating percentages."""
