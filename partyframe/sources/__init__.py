"""Data ingestion from declared tables, delivered files, local data and generated rows.

All file readers share one interface. They take a DataFrame of files: either a table with ``path`` and ``content``
columns or a listing from ``files.list_folder``. They pass through its other columns and add the decoded fields plus an
``error`` column, which is null for valid records and holds the error message otherwise.
"""
