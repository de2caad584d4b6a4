"""DataFrame transformations that process all collections in a single pass."""
