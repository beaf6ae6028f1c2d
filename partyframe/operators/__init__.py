"""DataFrame transformations. None of them assumes that all rows for a key fit in a single task."""
