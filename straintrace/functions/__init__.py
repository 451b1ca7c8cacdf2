"""Column expressions using Spark's built-in functions, and Arrow conversions for task kernels."""
