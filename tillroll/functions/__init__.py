"""Column expressions for receipt fields. Invalid input returns null instead of raising."""
