"""Column expressions for cleaning and validating values, using only built-in Spark functions."""
