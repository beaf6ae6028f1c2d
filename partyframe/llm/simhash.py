"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as is the sum of those
differences over disjoint bit segments. Distinct fingerprints are therefore grouped into tiles by segment popcounts,
and only tiles within the radius are compared. Larger corpora use more segments, which prunes more candidate pairs
without changing the result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from partyframe.arrow import to_vectors
from partyframe.llm.components import (
    LINK_SCHEMA,
    connected_components,
    contract,
    find_component_roots,
)
from partyframe.llm.corpus import (
    broadcast_if_small,
    document_key,
    map_text_blocks,
    unused_column_name,
)
from partyframe.operators.joins import join_lookup
from partyframe.storage.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_SIZE = 1024
_BITS = 64
_MAX_PARTS = 16
_MAX_NEIGHBOUR_CELLS = 300
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of each full text as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Text shorter than ``shingle_words`` words forms a single shingle.
    Null text and text with no words have fingerprint 0.
    """

    def compute_fingerprints(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks:
            texts = block.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [_fingerprint(text.lower().split(), shingle_words) for text in texts],
                pa.int64(),
            )

    return map_text_blocks(compute_fingerprints, text, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the smallest ID in the
    document's connected component. It is null only if every ID in the component is null. The additional ``key`` and
    ``first_key`` columns identify the document and its group's representative even when IDs are not unique.
    """
    hashed = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("node"),
        )
    )
    # Sort null IDs last.
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    nodes = materialize(
        hashed.groupBy("node").agg(F.min(sort_key).alias("first")), "fingerprints"
    )
    components = connected_components(
        find_near_duplicate_edges(nodes.select("node"), radius, tile_size)
    )

    with_roots = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("first").key.alias("first_key")
    )
    grouped = join_lookup(
        hashed,
        join_lookup(with_roots.drop("first"), representatives, ["root"]),
        ["node"],
    )
    return grouped.select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("first_key.doc_id").alias("component_id"),
        "key",
        "first_key",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row with the smallest ID per group from :func:`near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    key = unused_column_name(docs, "_key")
    key_counts = groups.groupBy(
        col("key").alias(key), (col("key") == col("first_key")).alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "surplus"
    )
    num_keys, num_tied = duplicate_keys.agg(count("*"), count_if("is_first")).first()

    join_condition = document_key() == col(key)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key), num_keys),
        join_condition,
        "left_anti",
    )
    if not num_tied:
        return unique_docs
    tied_docs = docs.join(
        broadcast_if_small(duplicate_keys.filter("is_first").select(key), num_tied),
        join_condition,
    )
    return unique_docs.union(tied_docs.dropDuplicates([key]).drop(key))


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as linking all pairs within Hamming distance ``radius``.

    The distinct fingerprints in ``node`` are grouped into cells by their segment popcounts. Large cells are split
    into tiles of about ``tile_size``, so a large near-duplicate cluster is compared across many tasks. Edges are
    emitted per node rather than per pair.
    """
    widths = _part_widths(nodes.count(), radius, tile_size)
    base = max(widths) + radius + 1
    starts = accumulate(widths, initial=0)
    parts = [
        shiftrightunsigned(shiftleft("node", start), _BITS - width)
        for start, width in zip(starts, widths)
    ]
    bucketed = nodes.withColumn(
        "cell",
        sum(bit_count(part).cast("bigint") * base**n for n, part in enumerate(parts)),
    )
    tile_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled = join_lookup(bucketed, tile_counts, ["cell"]).withColumn(
        "tile", pmod(xxhash64("node"), col("tiles"))
    )
    tiles = materialize(
        tiled.groupBy("cell", "tile").agg(collect_list("node").alias("nodes")), "tiles"
    )

    offsets = sorted(
        {abs(offset) for offset in _neighbour_cell_offsets(len(widths), radius, base)}
    )
    probes = tiles.withColumn("step", explode(lit(offsets))).withColumn(
        "other_cell", col("cell") + col("step")
    )
    last_tiles = tiles.groupBy(col("cell").alias("other_cell")).agg(
        F.max("tile").alias("last_tile")
    )
    first_tile = when(col("step") == 0, col("tile")).otherwise(0)
    candidates = join_lookup(probes, last_tiles, ["other_cell"]).select(
        "nodes",
        "other_cell",
        explode(sequence(first_tile, "last_tile")).alias("other_tile"),
    )
    pairs = candidates.join(
        tiles.toDF("other_cell", "other_tile", "others"), ["other_cell", "other_tile"]
    )
    return pairs.select("nodes", "others").mapInArrow(
        lambda batches: contract(_compare_tiles(batches, radius)), LINK_SCHEMA
    )


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _part_widths(num_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return segment widths for the finest split where a typical cell of random fingerprints fills a quarter tile."""
    best_widths = [_BITS]
    for num_parts in range(2, _MAX_PARTS + 1):
        widths = [(_BITS + i) // num_parts for i in range(num_parts)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        num_neighbours = (
            sum(
                2**n * math.comb(num_parts, n) * math.comb(radius, n)
                for n in range(num_parts + 1)
            )
            / 2
        )
        if (
            num_fingerprints * collision_probability < tile_size / 4
            or num_neighbours > _MAX_NEIGHBOUR_CELLS
        ):
            break
        best_widths = widths
    return best_widths


def _neighbour_cell_offsets(num_parts: int, radius: int, base: int) -> Sequence[int]:
    """Return the ID offsets of cells whose segment popcounts are within L1 distance ``radius``."""
    if not num_parts:
        return [0]
    deltas = range(-radius, radius + 1)
    return [
        delta + base * rest
        for delta in deltas
        for rest in _neighbour_cell_offsets(num_parts - 1, radius - abs(delta), base)
    ]


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*map(to_vectors, batch.columns)):
            within_radius = (
                np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
                <= radius
            )
            if within_radius.any():
                left_indices, right_indices = np.divmod(
                    np.flatnonzero(within_radius), len(right)
                )
                nodes = np.concatenate([left, right])
                roots = nodes[
                    find_component_roots(
                        left_indices, right_indices + len(left), len(nodes)
                    )
                ]
                yield pa.record_batch(
                    {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
                )
