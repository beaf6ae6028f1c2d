"""Apply user-defined Python functions to rows and batches.

Data is transferred in Arrow batches, and integer columns keep full precision even when they contain nulls. Python
functions are opaque to the optimizer, so select and filter first: nothing downstream is pushed down to the scan.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from partyframe.arrow import to_struct_type, to_numpy, to_records
from partyframe.storage.shared_values import MAX_BROADCAST_BYTES, share

BatchFormat = Literal["numpy", "pandas", "arrow"]
Batch = dict[str, np.ndarray] | pd.DataFrame | pa.Table

_NULLABLE_DTYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
    pa.float32(): pd.Float32Dtype(),
    pa.float64(): pd.Float64Dtype(),
}


def map_rows(
    df: DataFrame,
    func: Callable[..., Any],
    arg_columns: Sequence[Column | str],
    return_type: DataType | str,
    output_column: str = "result",
) -> DataFrame:
    """Add a column with ``func(*arg_columns)`` for each row. ``func`` must be pure; nulls are passed as ``None``."""
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(to_numpy(column).tolist() for column in columns))),
            arrow_type,
        )

    return df.withColumn(output_column, apply(*arg_columns))


def filter_rows(
    df: DataFrame, predicate: Callable[[Mapping[str, Any]], bool]
) -> DataFrame:
    """Keep the rows that satisfy ``predicate``, which receives each row as a mapping from column name to value."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    [bool(predicate(row)) for row in to_records(batch)], pa.bool_()
                )
            )

    return df.mapInArrow(filter_batches, df.schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batch], Batch],
    schema: StructType | str,
    batch_format: BatchFormat = "numpy",
) -> DataFrame:
    """Apply ``func`` to each batch of rows and select the ``schema`` columns from its result by name.

    ``batch_format`` determines the batch type:

    * ``numpy``: a dict of writable arrays. Numeric and boolean columns are masked arrays with nulls masked.
    * ``pandas``: a ``pandas.DataFrame`` with nullable dtypes.
    * ``arrow``: a ``pyarrow.Table``.
    """
    return _map_partitions(df, lambda: func, schema, batch_format)


def map_with_shared(
    df: DataFrame,
    func: Callable[[Any, Batch], Batch],
    shared: Any,
    schema: StructType | str,
    batch_format: BatchFormat = "numpy",
    setup: Callable[[Any], Any] | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func(shared, batch)`` with a read-only value loaded once per worker.

    If ``setup`` is given, it runs once per partition and ``func`` receives ``setup(shared)`` instead. Values larger
    than ``max_bytes`` are distributed as files rather than broadcast. Wrap a large table in ``share_table`` first.
    """
    load_shared = share(df.sparkSession, shared, max_bytes)

    def make_batch_func() -> Callable[[Batch], Batch]:
        value = load_shared()
        context = setup(value) if setup else value
        return lambda batch: func(context, batch)

    return _map_partitions(df, make_batch_func, schema, batch_format)


def _map_partitions(
    df: DataFrame,
    make_func: Callable[[], Callable[[Batch], Batch]],
    schema: StructType | str,
    batch_format: BatchFormat,
) -> DataFrame:
    converters = {"numpy": _to_arrays, "pandas": _to_pandas, "arrow": pa.table}
    if batch_format not in converters:
        raise ValueError(
            f"unknown batch format {batch_format!r}; choose from {list(converters)}"
        )
    convert = converters[batch_format]
    schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func = make_func()
        for batch in batches:
            result = func(convert(batch))
            yield from pa.table(
                {name: result[name] for name in arrow_schema.names}, schema=arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def _to_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: to_numpy(column)
        for name, column in zip(batch.schema.names, batch.columns)
    }


def _to_pandas(batch: pa.RecordBatch) -> pd.DataFrame:
    def to_pandas_dtype(
        arrow_type: pa.DataType,
    ) -> pd.api.extensions.ExtensionDtype | None:
        return (
            pd.ArrowDtype(arrow_type)
            if pa.types.is_nested(arrow_type)
            else _NULLABLE_DTYPES.get(arrow_type)
        )

    return batch.to_pandas(types_mapper=to_pandas_dtype)
