"""Predefined queries over a data directory that contains the input tables as ``NAME.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a temporary directory
that lasts for the lifetime of the application; to keep the tables, run the job directly. The ``*_sql`` modules provide
equivalent DuckDB SQL for independent validation.
"""
