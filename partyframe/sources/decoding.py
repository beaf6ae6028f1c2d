"""Parallel decoding of formats that have no Spark reader, one file or file split at a time.

Tasks stream files from filesystems they can open directly. For other filesystems, Spark loads the whole file first.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, replace, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.arrow import (
    to_struct_type,
    coalesce_batches,
    records_to_batches,
    prepend_repeated_row,
)
from partyframe.session import parallelism
from partyframe.sources.files import (
    SOURCE_COLUMNS,
    is_listing,
    is_streamable,
    with_content,
)
from partyframe.sources.stores import FileSystemCache

READ_BYTES = 1 << 20


class SourceFile(NamedTuple):
    """An open file with the index of the split to read (``piece``) and the total split count (``pieces``)."""

    path: str | None
    file: pa.NativeFile
    piece: int
    pieces: int


Decoder = Callable[[SourceFile, pa.Schema], Iterable[pa.RecordBatch]]


def decode_files(
    files_df: DataFrame, decoder: Decoder, schema: StructType | str
) -> DataFrame:
    """Decode each file into rows using ``decoder``.

    The decoder receives ``schema`` plus an ``error`` column and reports corrupt data as a row with ``error`` set.
    """
    decoded_schema = StructType([*to_struct_type(schema)]).add("error", "string")
    arrow_schema = to_arrow_schema(decoded_schema)
    passthrough_schema = files_df.drop(*SOURCE_COLUMNS).schema
    passthrough_cols = passthrough_schema.names

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            passthrough_batch = batch.select(passthrough_cols)
            source_arrays = {
                name: batch[name]
                for name in ("path", *SOURCE_COLUMNS)
                if name in batch.schema.names
            }
            for index in range(batch.num_rows):
                row = {
                    name: column[index].as_py()
                    for name, column in source_arrays.items()
                }
                with (
                    fs_cache.open(row["location"])
                    if "location" in row
                    else pa.BufferReader(row["content"])
                ) as file:
                    source = SourceFile(
                        row.get("path"), file, row.get("piece", 0), row.get("pieces", 1)
                    )
                    yield from (
                        prepend_repeated_row(passthrough_batch, index, decoded_batch)
                        for decoded_batch in decoder(source, arrow_schema)
                    )

    # A listing is small but expensive to process, so set the partition count explicitly instead of relying on AQE.
    if is_listing(files_df):
        files_df = (
            files_df.repartition(parallelism(files_df.sparkSession))
            if is_streamable(files_df)
            else with_content(files_df)
        )
    return files_df.mapInArrow(
        lambda batches: coalesce_batches(decode_partition(batches)),
        StructType([*passthrough_schema, *decoded_schema]),
    )


def make_record_decoder(
    decode_fn: Callable[[pa.NativeFile], Iterable[Mapping[str, Any]]],
) -> Decoder:
    """Create a decoder from a function that yields one mapping per row."""
    return lambda source, schema: records_to_batches(decode_fn(source.file), schema)


def describe_files(files_df: DataFrame) -> DataFrame:
    """Add ``num_bytes``, ``num_line_feeds`` and ``sha256`` columns computed from the raw content."""
    if is_listing(files_df):
        schema = "num_bytes bigint, num_line_feeds bigint, sha256 string"
        return decode_files(files_df, make_record_decoder(_describe_file), schema).drop(
            "error"
        )
    num_bytes = octet_length("content").cast("bigint")
    without_line_feeds = replace(col("content").cast("string"), lit("\n"))
    return files_df.withColumns(
        {
            "num_bytes": num_bytes,
            "num_line_feeds": num_bytes - octet_length(without_line_feeds),
            "sha256": sha2("content", 256),
        }
    )


def get_valid_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the error-free rows from any reader's output."""
    return decoded_df.where(col("error").isNull()).drop("error", "record")


def get_decode_errors(decoded_df: DataFrame) -> DataFrame:
    """Return ``path`` and ``error`` for the invalid rows in any reader's output."""
    return decoded_df.where(col("error").isNotNull()).select("path", "error")


def _describe_file(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    digest, num_line_feeds = hashlib.sha256(), 0
    while chunk := file.read(READ_BYTES):
        digest.update(chunk)
        num_line_feeds += chunk.count(b"\n")
    yield {
        "num_bytes": file.tell(),
        "num_line_feeds": num_line_feeds,
        "sha256": digest.hexdigest(),
    }
