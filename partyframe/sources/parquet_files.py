"""Read Parquet input files with schema drift into a single DataFrame.

Each row group is decoded at most once and its records are emitted immediately. If a later part of the file turns out
to be corrupt, possibly in another task, an error row is emitted and the file's records are removed with an anti join.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from partyframe.arrow import ROWS_PER_BATCH, records_to_batches
from partyframe.operators.joins import join_lookup
from partyframe.operators.ordering import first_per_key
from partyframe.sources.decoding import READ_BYTES, SourceFile, decode_files
from partyframe.sources.files import has_suffix, is_listing, is_streamable
from partyframe.storage.workspace import materialize

SPLIT_BYTES = 64 << 20
_UNREADABLE = "unreadable Parquet"
_WITHDRAWN = "unreadable Parquet row group"
_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, KeyError, UnicodeError)


def parse_parquet(
    files: DataFrame,
    schema: StructType | str,
    where: pc.Expression | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per record, matching declared columns by exact name and casting them where it is lossless.

    Missing columns are null and undeclared columns are not read. The ``where`` predicate is pushed down: row groups
    are pruned by their statistics and the remaining records are filtered in the decoder. If any part read from a file
    is corrupt, the file produces one ``error`` row and no records. Listed files larger than ``piece_bytes`` are split
    across tasks by row group. Files are decoded eagerly into a working table.
    """
    file_id = (
        xxhash64("location") if is_listing(files) else monotonically_increasing_id()
    )
    splits = split_parquet_files(files.withColumn("_file", file_id), piece_bytes)
    decoded = materialize(
        decode_files(splits, partial(decode_parquet, where=where), schema), "parquet"
    )
    row_group_errors = decoded.filter(is_file_invalidating_error(col("error")))
    if row_group_errors.isEmpty():
        return decoded.drop("_file")
    file_errors = materialize(
        first_per_key(row_group_errors, ["_file"], ["error"]), "withdrawals"
    )
    return (
        join_lookup(decoded, file_errors.select("_file"), ["_file"], "left_anti")
        .union(file_errors)
        .drop("_file")
    )


def is_file_invalidating_error(error: Column) -> Column:
    """Return whether an error from :func:`decode_parquet` invalidates all records decoded from the same file."""
    return error.startswith(_WITHDRAWN)


def split_parquet_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Explode each streamable Parquet file into one row per split, the subset of row groups that one task reads."""
    if not (is_listing(files) and is_streamable(files)):
        return files
    num_splits = when(
        has_suffix(".parquet"), ceil(col("file_bytes") / max(piece_bytes, 1))
    )
    with_split_count = files.withColumn("pieces", greatest(num_splits, lit(1)))
    return with_split_count.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )


def decode_parquet(
    source: SourceFile, schema: pa.Schema, where: pc.Expression | None = None
) -> Iterator[pa.RecordBatch]:
    """Decode one file split, stopping at the first error. Only the first split reports a corrupt footer."""
    try:
        file = pq.ParquetFile(source.file, buffer_size=READ_BYTES)
        read_columns = [
            name
            for name in schema.names
            if name != "error" and name in file.schema_arrow.names
        ]
        row_groups = _prune_row_groups(source, file, schema, where)[
            source.piece :: source.pieces
        ]
    except _CORRUPT_FILE_ERRORS as exc:
        yield from records_to_batches(
            [] if source.piece else [{"error": f"{_UNREADABLE}: {exc}"}], schema
        )
        return
    try:
        for raw in (
            file.iter_batches(
                ROWS_PER_BATCH, row_groups, read_columns, use_threads=False
            )
            if row_groups
            else ()
        ):
            raw.validate(full=True)
            columns = {
                name: raw[name] if name in read_columns else pa.nulls(len(raw))
                for name in schema.names
            }
            batch = pa.record_batch(columns).cast(schema)
            yield from (
                [batch] if where is None else pa.table(batch).filter(where).to_batches()
            )
    except _CORRUPT_FILE_ERRORS as exc:
        yield from records_to_batches([{"error": f"{_WITHDRAWN}: {exc}"}], schema)


def _prune_row_groups(
    source: SourceFile,
    file: pq.ParquetFile,
    schema: pa.Schema,
    where: pc.Expression | None,
) -> list[int]:
    """Return the row groups whose statistics may match ``where``, or all if a cast could change a column's sort order."""
    file_types = {field.name: field.type for field in file.schema_arrow}
    if where is None or not all(
        _has_same_sort_order(file_types.get(field.name, field.type), field.type)
        for field in schema
    ):
        return list(range(file.num_row_groups))
    missing_are_null = pc.scalar(True)
    for name in set(schema.names) - set(file_types):
        missing_are_null &= pc.field(name).is_null()
    read_schema = pa.schema(
        {field.name: file_types.get(field.name, field.type) for field in schema}
    )
    fragment = ds.ParquetFileFormat().make_fragment(
        source.file, partition_expression=missing_are_null
    )
    return [
        row_group.id for row_group in fragment.subset(where, read_schema).row_groups
    ]


def _has_same_sort_order(actual: pa.DataType, declared: pa.DataType) -> bool:
    return actual == declared or (
        pa.types.is_signed_integer(actual) and pa.types.is_signed_integer(declared)
    )
