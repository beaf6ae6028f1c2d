"""Write globally sorted tables and read them back with row numbers."""

import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from partyframe.operators.ordering import sort_rows
from partyframe.storage.tables import StoredTable

_FILE_NAME = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], table: StoredTable
) -> None:
    """Overwrite ``table`` so that reading its files in part number order yields rows sorted by ``order_by``."""
    table.replace(sort_rows(df, order_by))


def read_sorted(table: StoredTable) -> DataFrame:
    """Read a table written by :func:`write_sorted`, adding the 1-based global row number as ``place``.

    The row number comes from the row's index in its file plus the row count of earlier files, so no task processes the
    whole table. Only one count per file, that is, per sort partition, is collected and broadcast.
    """
    df = table.read().select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    row_counts = dict(df.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: [int(number) for number in _FILE_NAME.match(name).groups()],
    )
    first_row_numbers = list(
        accumulate((row_counts[name] for name in files), initial=1)
    )[:-1]
    offsets = pa.table(
        {
            "_file": pa.array(files, pa.string()),
            "_first": pa.array(first_row_numbers, pa.int64()),
        }
    )
    joined_df = df.join(broadcast(table.spark.createDataFrame(offsets)), "_file")
    return joined_df.select((col("_first") + col("_index")).alias("place"), "*").drop(
        "_file", "_first", "_index"
    )
