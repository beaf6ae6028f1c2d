"""Partition a corpus into byte-balanced shards with a histogram sort, using only DataFrame functions.

Documents are ordered by a hash of their text and then of their id, which mixes sources evenly and keeps duplicates
adjacent. Each round computes exact byte counts per key range, and refines the histogram only where a shard boundary is
still outside the tolerance. Only counts are collected to the driver, and the text is shuffled once.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from partyframe.llm.corpus import unused_column_name
from partyframe.session import parallelism
from partyframe.storage.workspace import materialize

_TEXT_BITS, _ID_BITS = 40, 16
_KEY_BITS = _TEXT_BITS + _ID_BITS
# Each round splits a key range into 2**8 subranges.
_PROBE_BITS = 8
PIECE_BYTES = 256 << 20
MAX_PIECES = 1 << 15
_ROUTE_SCHEMA = "struct<low: bigint, piece: int, shard: int, first_slot: bigint>"


class _KeyRange(NamedTuple):
    """A range of ``2**bits`` keys starting at ``low``, with the byte size and row count of its documents."""

    low: int
    bits: int
    size: int
    rows: int


class _Route(NamedTuple):
    """The destination of a key range. A piece is a partition of a shard, sorted and written by one task."""

    low: int
    piece: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` and ``slot`` (the 0-based row number within the shard).

    Each shard's byte size is within a relative ``tolerance`` of the mean, or else differs by no more than the size of
    its boundary documents. Identical texts share a shard unless they must be split to meet the tolerance. Rows with the
    same id and text are never split and get consecutive slots. Null text has size 1, and null is treated as a regular
    id. The result is independent of input order and partitioning. Existing columns with these names are overwritten.
    Empty input produces empty output.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance cannot be negative"
        )
    spark = docs.sparkSession
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    keys = materialize(
        docs.select(_sort_key().alias("key"), size.alias("size")), "shard-keys"
    )
    num_tasks = parallelism(spark)

    ranges, splits_by_round = [], []
    to_split = [_KeyRange(0, _KEY_BITS, 0, 0)]
    while to_split:
        splits_by_round.append(to_split)
        ranges = sorted({*ranges, *_split_ranges(keys, to_split)} - set(to_split))
        to_split = _find_ranges_to_split(ranges, num_shards, tolerance, num_tasks)

    # Regardless of corpus size, the routing table has at most 2**_PROBE_BITS rows per shard and piece in each round.
    routes = _build_routes(ranges, num_shards, num_tasks)
    key, route, piece = (
        unused_column_name(docs, name) for name in ("_key", "_route", "_piece")
    )
    route_array = from_json(
        lit(json.dumps([entry._asdict() for entry in routes])),
        f"array<{_ROUTE_SCHEMA}>",
    )
    routes_df = spark.range(1, numPartitions=1).select(
        explode(route_array).alias(route)
    )

    routed = docs.withColumn(key, _sort_key()).join(
        broadcast(routes_df), _find_range_start(key, splits_by_round) == col(route).low
    )
    num_partitions = 1 + max((entry.piece for entry in routes), default=0)
    repartitioned = routed.withColumn(piece, col(route).piece).repartitionById(
        num_partitions, piece
    )
    row_number = F.row_number().over(
        Window.partitionBy(piece).orderBy(key, "doc_id", "text")
    )
    new_columns = {
        "size": size,
        "shard": col(route).shard,
        "slot": col(route).first_slot + row_number - 1,
    }
    return repartitioned.withColumns(new_columns).drop(key, route, piece)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet to a new directory, partitioned by ``shard``.

    Reading a shard's files in part-number order returns its documents in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_hash = shiftrightunsigned(xxhash64(coalesce("text", lit(""))), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )


def _clear_low_bits(key: str, bits: int) -> Column:
    return shiftleft(shiftright(key, bits), bits)


def _is_in_ranges(key: str, ranges: Sequence[_KeyRange]) -> Column:
    """Check whether a key falls in any of ``ranges``, which must all have the same width."""
    lower_bounds = ", ".join(f"{entry.low}L" for entry in ranges)
    return expr(
        f"shiftleft(shiftright(`{key}`, {ranges[0].bits}), {ranges[0].bits}) IN ({lower_bounds})"
    )


def _split_ranges(keys: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Split ranges into equal-width subranges, aggregating their byte sizes and row counts across all partitions."""
    bits = ranges[0].bits - _PROBE_BITS
    histogram = (
        keys.filter(_is_in_ranges("key", ranges))
        .groupBy(_clear_low_bits("key", bits))
        .agg(F.sum("size"), count("*"))
    )
    return [_KeyRange(low, bits, size, rows) for low, size, rows in histogram.collect()]


def _target_piece_bytes(total_bytes: int, num_tasks: int) -> float:
    return max(min(PIECE_BYTES, total_bytes / num_tasks), total_bytes / MAX_PIECES)


def _find_ranges_to_split(
    ranges: Sequence[_KeyRange], num_shards: int, tolerance: float, num_tasks: int
) -> list[_KeyRange]:
    """Return the ranges that are too large for one task or contain a shard boundary too far from both endpoints."""
    offsets = [0, *accumulate(entry.size for entry in ranges)]
    shard_size = offsets[-1] / num_shards
    piece_limit = _target_piece_bytes(offsets[-1], num_tasks)
    to_split = {entry for entry in ranges if entry.size > piece_limit}
    for shard in range(1, num_shards if ranges else 1):
        i = bisect_right(offsets, shard * shard_size) - 1
        if (
            min(shard * shard_size - offsets[i], offsets[i + 1] - shard * shard_size)
            > tolerance * shard_size / 2
        ):
            to_split.add(ranges[i])
    return sorted(entry for entry in to_split if entry.bits and entry.rows > 1)


def _build_routes(
    ranges: Sequence[_KeyRange], num_shards: int, num_tasks: int
) -> list[_Route]:
    """Assign each range to the shard containing its byte midpoint, so shards end at the nearest range boundary."""
    total_bytes = sum(entry.size for entry in ranges)
    piece_limit = _target_piece_bytes(total_bytes, num_tasks)
    routes = []
    offset = 0
    current_shard = None
    piece = -1
    piece_size = 0
    slot = 0
    first_slot = 0
    for entry in ranges:
        shard = (2 * offset + entry.size) * num_shards // (2 * total_bytes)
        if shard != current_shard:
            current_shard, slot = shard, 0
        if slot == 0 or piece_size + entry.size > piece_limit:
            piece, piece_size, first_slot = piece + 1, 0, slot
        routes.append(_Route(entry.low, piece, shard, first_slot))
        offset = offset + entry.size
        piece_size = piece_size + entry.size
        slot = slot + entry.rows
    return routes


def _find_range_start(
    key: str, splits_by_round: Sequence[Sequence[_KeyRange]]
) -> Column:
    """Return the lower bound of the final range containing a key, given the ranges split in each round."""
    starts = [
        when(
            _is_in_ranges(key, ranges),
            _clear_low_bits(key, ranges[0].bits - _PROBE_BITS),
        )
        for ranges in splits_by_round
    ]
    return coalesce(*reversed(starts))
