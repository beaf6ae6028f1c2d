"""Convert small datasets between Python and Spark: records, pandas DataFrames, NumPy arrays and Arrow tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from partyframe.errors import TooLargeError

log = logging.getLogger(__name__)

MAX_LOCAL_ROWS = 1_000_000


def from_arrow(
    spark: SparkSession, table: pa.Table, row_no: str | None = None
) -> DataFrame:
    """Create a DataFrame from an Arrow table. DataFrames are unordered, so ``row_no`` may name a 0-based index column.

    Null-typed columns are cast to string, since Parquet cannot store them without a concrete type.
    """
    fields = [
        field.with_type(pa.string()) if pa.types.is_null(field.type) else field
        for field in table.schema
    ]
    table = table.cast(pa.schema(fields))
    if row_no:
        table = table.add_column(
            0, row_no, pa.array(np.arange(table.num_rows, dtype=np.int64))
        )
    return spark.createDataFrame(table)


def from_items(
    spark: SparkSession,
    items: Sequence[Mapping[str, Any]],
    row_no: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame from records, inferring the schema from all of them.

    The given ``columns`` come first and exist even if no record has them; the rest follow in order of first
    appearance. Missing fields become null, integers are 64-bit and nested mappings become structs.
    """
    column_names = dict.fromkeys([*columns, *(name for item in items for name in item)])
    if not column_names:
        raise ValueError("cannot infer a schema from records without fields")
    df = from_arrow(
        spark,
        pa.table({name: [item.get(name) for item in items] for name in column_names}),
        row_no,
    )
    log.info("inferred %s from %d records", df.schema.simpleString(), len(items))
    return df


def from_pandas(
    spark: SparkSession, pandas_df: pd.DataFrame, row_no: str | None = None
) -> DataFrame:
    """Create a DataFrame from a pandas DataFrame, dropping the index. Missing values become null."""
    return from_arrow(
        spark, pa.Table.from_pandas(pandas_df, preserve_index=False), row_no
    )


def from_numpy(
    spark: SparkSession, array: np.ndarray, row_no: str | None = None
) -> DataFrame:
    """Create a DataFrame with a ``data`` column and one row per element along the array's first axis.

    For a 2-D array each row holds a list. With more dimensions, the list is flattened and ``shape`` holds its shape.
    """
    if array.ndim == 1:
        return from_arrow(spark, pa.table({"data": array}), row_no)
    offsets = np.arange(len(array) + 1) * np.prod(array.shape[1:])
    df = from_arrow(
        spark,
        pa.table({"data": pa.ListArray.from_arrays(offsets, array.ravel())}),
        row_no,
    )
    return df.withColumn("shape", lit(list(array.shape[1:]))) if array.ndim > 2 else df


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def collect_as_arrow(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> pa.Table:
    """Collect a small DataFrame to the driver. Raises ``TooLargeError`` above ``max_rows`` instead of truncating."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(
            f"the table has more than {max_rows} rows; work on it as a DataFrame"
        )
    return table
