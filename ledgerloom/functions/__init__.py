"""Column expressions: JSON typing, business rules and text rendering."""
