"""Split CSV files of any size into records, reading each file in parallel across tasks.

Spark's text reader splits files at line feeds, but a line feed inside quotes does not end a record. Each line, and
therefore each split, preserves, toggles or resets the quote state. The first pass computes each split's state
transition, a prefix scan over those few rows gives each split's starting quote state, and the second pass uses it to
join lines into records. The first pass also keeps each split's boundary parts (*edges*): its first record, which may be
the header, and fragments of records that span splits. Only these are shuffled for reassembly.

As in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019), the first pass speculates
that each split starts outside quotes and is rerun only for mispredicted splits.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    get,
    lag,
    last,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from partyframe.arrow import coalesce_batches
from partyframe.errors import TooLargeError
from partyframe.operators.joins import join_lookup
from partyframe.sources.scans import uri_to_location, scan
from partyframe.storage.workspace import materialize

# A record must fit in a single column value. Anything larger than this most likely has an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# When splitting into records, treat a stray quote as a literal character so that it corrupts only one record.
_ANY_FIELD = rf"(?:{QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n)?"

# The same rules per line: match a line that ends inside quotes, given an unquoted or a quoted start.
_INSIDE = r'(?:[^"]|"")*'
_CLOSING = r'"(?:[^",][^,]*)?,'
_UP_TO_OPENING_QUOTE = rf'(?:"{_INSIDE}{_CLOSING}|(?:[^",][^,]*)?,)*"'
_ENDS_QUOTED = (
    rf"^{_UP_TO_OPENING_QUOTE}{_INSIDE}$",
    rf"^(?:{_INSIDE}{_CLOSING}{_UP_TO_OPENING_QUOTE})?{_INSIDE}$",
)

# Parts of a split, in order: leading fragment, first record, interior records, trailing fragment and end marker.
_HEAD, _FIRST, _INNER, _TAIL, _END = range(5)
_PARTS_SCHEMA = "file string, start bigint, part bigint, texts array<binary>, ends_quoted array<boolean>"
_BATCH_BYTES = 1 << 20


def scan_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each non-blank listed file's ``header``, and its remaining ``records`` in arrays of bounded length.

    Both DataFrames include the file's ``location``, and the second also includes its header. Empty lines are skipped.
    A record that spans splits and exceeds ``MAX_RECORD_BYTES`` raises ``TooLargeError`` and is never truncated.
    """
    text_df = scan(files, "text", "value string", lineSep="\n")
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "binary(value)",
    )
    boundary_df = materialize(
        lines_df.mapInArrow(partial(_cut, (), True), _PARTS_SCHEMA), "csv-edges"
    )
    if quoted_splits := _find_splits_starting_in_quotes(boundary_df):
        is_mispredicted = _matches_split_hashes(quoted_splits.values())
        reparsed_df = lines_df.filter(is_mispredicted).mapInArrow(
            partial(_cut, quoted_splits, True), _PARTS_SCHEMA
        )
        boundary_df = boundary_df.filter(~is_mispredicted).union(
            materialize(reparsed_df, "csv-edges")
        )
        _check_record_sizes(boundary_df)

    reassembled_df = materialize(_reassemble_records(boundary_df), "csv-edges")
    headers_df = reassembled_df.filter("is_first").select(
        "location", col("records")[0].alias("header")
    )
    header_offset = col("is_first").cast("int")
    boundary_records_df = reassembled_df.select(
        "location",
        F.slice("records", 1 + header_offset, size("records")).alias("records"),
    )
    interior_df = lines_df.mapInArrow(
        partial(_cut, quoted_splits, False), _PARTS_SCHEMA
    )
    interior_df = interior_df.select(
        uri_to_location(col("file")), transform("texts", _decode_utf8)
    )
    return headers_df, join_lookup(
        boundary_records_df.union(interior_df), headers_df, ["location"]
    )


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


def _find_splits_starting_in_quotes(
    boundary_df: DataFrame,
) -> dict[tuple[str, int], tuple[int, int]]:
    """Map splits that start inside quotes to their file and split hashes. There are fewer such splits than tasks."""
    after_unquoted = col("ends_quoted")[0]
    after_quoted = col("ends_quoted")[1]
    window = Window.partitionBy("file").orderBy("start")
    splits_df = boundary_df.filter(col("part") == _END)
    splits_df = splits_df.withColumn(
        "flips", count_if(after_unquoted & ~after_quoted).over(window)
    )
    last_reset = last(
        when(after_unquoted == after_quoted, after_unquoted.cast("int") + col("flips")),
        True,
    ).over(window)
    splits_df = splits_df.withColumn(
        "parity", (coalesce(last_reset, lit(0)) + col("flips")) % 2
    )
    quoted_splits_df = splits_df.withColumn(
        "before", lag("parity").over(window)
    ).filter(col("before") == 1)
    rows = quoted_splits_df.select(
        "file", "start", xxhash64("file"), xxhash64("file", "start")
    ).collect()
    return {row[:2]: row[2:] for row in rows}


def _matches_split_hashes(hashes: Collection[tuple[int, int]]) -> Column:
    """Build a predicate matching the given splits. The file-only condition lets the scan prune other files."""
    file_hashes, split_hashes = (
        ", ".join(f"{value}L" for value in column) for column in zip(*hashes)
    )
    return expr(
        f"xxhash64(file) IN ({file_hashes}) AND xxhash64(file, start) IN ({split_hashes})"
    )


def _assign_record_numbers(boundary_df: DataFrame) -> DataFrame:
    """Assign the same ``number`` to all fragments of a record, starting at 1 in each file."""
    record_number = count_if(col("part") != _HEAD).over(
        Window.partitionBy("file").orderBy("start", "part")
    )
    return boundary_df.filter(col("part") != _END).withColumn("number", record_number)


def _check_record_sizes(boundary_df: DataFrame) -> None:
    part_sizes_df = boundary_df.select(
        "file", "start", "part", octet_length(get("texts", 0)).alias("size")
    )
    record_sizes_df = (
        _assign_record_numbers(part_sizes_df)
        .groupBy("file", "number")
        .agg(F.sum("size").alias("size"))
    )
    if (
        oversized := record_sizes_df.filter(col("size") > MAX_RECORD_BYTES)
        .select(uri_to_location(col("file")), "size")
        .first()
    ):
        raise TooLargeError(
            f"{oversized[0]} has a record of {oversized[1]} bytes; is one of its quotes never closed?"
        )


def _reassemble_records(boundary_df: DataFrame) -> DataFrame:
    """Concatenate fragments into ``records`` by record number. Only an unclosed quote yields several per number."""
    parts = sort_array(
        collect_list(struct("start", _decode_utf8(col("texts")[0]).alias("text")))
    )
    text_df = (
        _assign_record_numbers(boundary_df)
        .groupBy("file", "number")
        .agg(concat_ws("\n", parts["text"], lit("")).alias("text"))
    )
    return text_df.select(
        uri_to_location(col("file")).alias("location"),
        (col("number") == 1).alias("is_first"),
        array_remove(regexp_extract_all("text", lit(RECORD_PATTERN)), "").alias(
            "records"
        ),
    )


def _cut(
    quoted: Collection, wants_edges: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each split in a task, yield its boundary parts if ``wants_edges``, otherwise its interior records."""

    def iter_part_batches() -> Iterator[pa.RecordBatch]:
        for (file, start), runs in groupby(_runs(batches), itemgetter(0)):
            for part, texts, ends_quoted in _iter_split_parts(
                map(itemgetter(1), runs), (file, start) in quoted
            ):
                if wants_edges != (part == _INNER):
                    columns = [
                        [file],
                        [start],
                        [part],
                        pa.ListArray.from_arrays([0, len(texts)], texts),
                        [ends_quoted],
                    ]
                    yield pa.record_batch(
                        columns, ["file", "start", "part", "texts", "ends_quoted"]
                    )

    return coalesce_batches(iter_part_batches(), _BATCH_BYTES)


def _runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for files, starts, lines in (batch.columns for batch in batches if batch.num_rows):
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        boundaries = np.flatnonzero(is_new_split.to_numpy(zero_copy_only=False)) + 1
        for first, stop in pairwise([0, *boundaries, len(lines)]):
            yield (files[first].as_py(), starts[first].as_py()), lines[first:stop].cast(
                pa.binary()
            )


def _iter_split_parts(
    blocks: Iterable[pa.Array], starts_quoted: bool
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Yield the parts of one split, each with the current quote state for an unquoted and for a quoted start."""
    ends_quoted = np.array([False, True])
    buffer = []
    part = _HEAD if starts_quoted else _FIRST
    for lines in blocks:
        is_quoted = _compute_quote_states(lines, ends_quoted)
        ends_quoted = is_quoted[:, -1]
        end_offsets = np.flatnonzero(~is_quoted[int(starts_quoted)]) + 1
        if not len(end_offsets):
            buffer.append(lines)
            continue
        records = _join_lines([*buffer, lines], end_offsets + sum(map(len, buffer)))
        buffer = [lines[end_offsets[-1] :]]
        if part == _HEAD:
            yield part, records[:1], ends_quoted
            records, part = records[1:], _FIRST
        records = records.filter(pc.invert(pc.is_in(records, pa.array([b"", b"\r"]))))
        if part == _FIRST and len(records):
            yield part, records[:1], ends_quoted
            records, part = records[1:], _INNER
        yield _INNER, pc.if_else(
            pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
        ), ends_quoted
    if num_buffered_lines := sum(map(len, buffer)):
        yield _HEAD if part == _HEAD else _TAIL, _join_lines(
            buffer, [num_buffered_lines]
        ), ends_quoted
    yield _END, pa.array([], pa.binary()), ends_quoted


def _join_lines(lines: list[pa.Array], end_offsets: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets), pa.concat_arrays(lines)),
        b"\n",
    )


def _compute_quote_states(lines: pa.Array, before: np.ndarray) -> np.ndarray:
    """Return whether each line ends quoted for each initial state in ``before``: the last reset XOR later toggles."""
    matches = (pc.match_substring_regex(lines, pattern) for pattern in _ENDS_QUOTED)
    after_unquoted, after_quoted = (
        mask.to_numpy(zero_copy_only=False) for mask in matches
    )
    toggle_parity = np.logical_xor.accumulate(after_unquoted & ~after_quoted)
    last_reset_index = np.maximum.accumulate(
        np.where(after_unquoted == after_quoted, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            before[:, None],
            (after_unquoted ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )
