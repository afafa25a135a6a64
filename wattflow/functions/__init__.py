"""Column expressions: text parsing and calendar features."""
