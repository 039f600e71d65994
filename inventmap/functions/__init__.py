"""Column expressions based on Spark's built-in functions, and NumPy helpers for individual geometries."""
