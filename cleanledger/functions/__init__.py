"""Column expressions and shared statistics."""
