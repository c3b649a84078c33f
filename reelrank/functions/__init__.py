"""Column expressions and Arrow-to-NumPy helpers for executor-side kernels."""
