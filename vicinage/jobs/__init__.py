"""Jobs that run the operators against a saved namespace. Each job commits atomically."""
