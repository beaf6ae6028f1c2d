"""Storage for results: Parquet tables with atomic commits, and working directories shared by all executors."""
