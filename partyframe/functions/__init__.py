"""Column expressions for exact integers, vectors, deterministic random numbers, labels and nested records."""
