"""Column expressions for the marketplace's business rules."""
