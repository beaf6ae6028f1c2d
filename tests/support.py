"""Test helpers for comparing results and building small DataFrames."""

import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

INT64_MAX, INT64_MIN = 2**63 - 1, -(2**63)


def assert_same_rows(actual, expected, rel=1e-9):
    """Assert that two collections of rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if hasattr(actual, "collect") else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's schema and rows match a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_same_rows(df, [row.values() for row in expected.to_pylist()])


def read_rows(data_dir, table_name):
    """Read a Parquet table into a list of dictionaries without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_valid_sample_rows(data_dir, labelled=False):
    """Return samples with a non-null party ID, five finite features and, if ``labelled``, a finite label."""

    def all_finite(values):
        return all(value is not None and math.isfinite(value) for value in values)

    rows = [
        row
        for row in read_rows(data_dir, "party_samples")
        if row["party_id"] is not None
    ]
    rows = [
        row
        for row in rows
        if len(row["features"] or []) == 5 and all_finite(row["features"])
    ]
    return [row for row in rows if all_finite([row["label"]])] if labelled else rows


def make_samples_df(spark, matrices, labelled=False):
    """Build a samples DataFrame from one matrix per party. If ``labelled``, the last column is the label."""
    rows = [
        (party, [float(x) for x in row])
        for party, matrix in matrices.items()
        for row in matrix
    ]
    columns = {
        "sample_id": range(len(rows)),
        "party_id": [party for party, _ in rows],
        "features": [row[:-1] if labelled else row for _, row in rows],
    }
    return spark.createDataFrame(
        pa.table(
            columns | ({"label": [row[-1] for _, row in rows]} if labelled else {})
        )
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_split_size(spark, num_bytes):
    """Return a context manager that sets the maximum input split size to ``num_bytes``."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(num_bytes)})


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(actual, expected, rel):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel) for a, b in zip(actual, expected)
        )
    return actual == expected
