"""Column expressions and the scalar helper functions they use."""
