"""Read-only data quality checks. Each reads the layers of a source and returns its findings."""
