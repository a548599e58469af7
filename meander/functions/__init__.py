"""Column expressions, and the NumPy steps that run inside tasks."""
