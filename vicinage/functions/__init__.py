"""Column expressions for vectors, distances, vector text, attributes and key patterns."""
