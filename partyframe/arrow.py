"""Helpers for processing Arrow batches on executors. Conversions preserve nulls and 64-bit integer precision."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000
BUFFER_BYTES = 32 << 20


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_numpy(column: pa.Array) -> np.ndarray:
    """Copy a column to a writable array: masked for numeric and boolean types, object for string and nested types."""
    dtype = column.type
    if (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_boolean(dtype)
    ):
        values = column.fill_null(pa.scalar(0).cast(dtype)).to_numpy(
            zero_copy_only=False, writable=True
        )
        return np.ma.MaskedArray(
            values, mask=column.is_null().to_numpy(zero_copy_only=False)
        )
    if pa.types.is_nested(dtype) or (pa.types.is_timestamp(dtype) and dtype.tz):
        return np.fromiter(column.to_pylist(), dtype=object, count=len(column))
    return column.to_numpy(zero_copy_only=False, writable=True)


def to_records(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict of column names to native Python values."""
    names = batch.schema.names
    for values in zip(*(to_numpy(column).tolist() for column in batch.columns)):
        yield dict(zip(names, values))


def records_to_batches(
    records: Iterable[Mapping[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert records to batches of at most ``ROWS_PER_BATCH`` rows. Missing fields become null."""
    for chunk in batched(records, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def to_vectors(column: pa.ListArray) -> list[np.ndarray]:
    """Return a read-only NumPy view of each row in a numeric list column."""
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[start:stop] for start, stop in pairwise(column.offsets.to_numpy())]


def prepend_repeated_row(
    batch: pa.RecordBatch, index: int, beside: pa.RecordBatch
) -> pa.RecordBatch:
    """Prepend the columns of ``batch`` to ``beside``, repeating the values at ``index`` for every row."""
    indices = pa.array(np.full(beside.num_rows, index))
    columns = [column.take(indices) for column in batch.columns]
    return pa.record_batch(
        columns + beside.columns, names=batch.schema.names + beside.schema.names
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about ``limit`` bytes, skipping empty ones."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield flush_batches(buffer)
            buffered_bytes = 0
    if buffer:
        yield flush_batches(buffer)


def flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer so the originals can be freed while the result is processed."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def group_rows(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Reorder rows so equal keys are contiguous, and return the reordered batch and the group offsets.

    The group containing the last input row is placed last.
    """
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list"), ("_row", "max")]
    )
    row_indices = groups.sort_by("_row_max")["_row_list"].combine_chunks()
    return batch.take(row_indices.flatten()), row_indices.offsets.to_numpy()
