"""DataFrame plans that define each layer's tables. Nothing in this package publishes a table."""
