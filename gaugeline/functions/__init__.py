"""Column expressions for the strings, numbers and timestamps in monitoring records."""
