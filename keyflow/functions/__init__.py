"""Column expressions: the business rules, built from Spark's built-in functions."""
