"""Column-level building blocks. Everything here compiles to Spark's built-in expressions."""
