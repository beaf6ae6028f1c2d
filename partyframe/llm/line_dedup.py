"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

Documents that share a line hash are aligned with patience diff, and matching blocks are removed from the later one.
Each document is paired only with the first document containing that line, so the number of pairs grows linearly with
the number of copies, not quadratically. Pairing and alignment use hashes; text is only reread to remove lines.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from partyframe.arrow import to_vectors
from partyframe.llm.corpus import (
    broadcast_if_small,
    document_key,
    map_text_blocks,
    unused_column_name,
)
from partyframe.llm.patience import common_blocks
from partyframe.operators.joins import join_lookup
from partyframe.storage.workspace import materialize

# Long documents are aligned in sections to bound the size of each alignment.
SECTION_LINES = 512
_LINE_SIGNATURE_TYPE = (
    "struct<hashes: array<bigint>, lengths: array<int>, numbers: array<int>, "
    "anchors: array<struct<anchor: bigint, place: int, is_new: boolean>>>"
)


@dataclass(frozen=True)
class DuplicateBlockRule:
    """Criteria for a duplicate block. Comparisons ignore blank lines and leading and trailing whitespace.

    Attributes:
        min_chars: Minimum block length in characters. Shorter matches may be coincidental and are kept. A shorter
            line is therefore hashed with the following lines, and again with the preceding ones, to reach this length.
    """

    min_chars: int = 40


def dedup_lines(
    docs: DataFrame,
    rule: DuplicateBlockRule = DuplicateBlockRule(),
    count: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and record the number of removed lines in the column named by ``count``.

    All rows and columns are preserved. The document with the smallest ``doc_id`` keeps a block, and repeats within a
    document are kept. Blank lines are removed with the preceding line, so an exact duplicate becomes empty unless it
    is shorter than the minimum block length. Rows with null or empty text or a null ID are unchanged. Duplicate rows
    count as one document and get the same result; other ties on ID are broken by hash. An existing column with the
    name given in ``count`` is overwritten. Empty input produces empty output.
    """
    key_col = unused_column_name(docs, "_key")
    lines_col = unused_column_name(docs, "_lines")
    duplicates_df = materialize(
        find_duplicate_lines(docs, rule).toDF(key_col, lines_col), "cuts"
    )
    num_rows, payload_bytes = duplicates_df.agg(
        F.count("*"), F.sum(size(lines_col)) * 4
    ).first()
    joined_df = docs.join(
        broadcast_if_small(duplicates_df, num_rows, payload_bytes or 0),
        document_key() == col(key_col),
        "left",
    )
    text = when(col(lines_col).isNull(), col("text")).otherwise(
        _remove_lines(col("text"), col(lines_col))
    )
    removed_count = coalesce(array_size(lines_col), lit(0)).cast("bigint")
    return joined_df.withColumns({"text": text, count: removed_count}).drop(
        key_col, lines_col
    )


def find_duplicate_lines(
    docs: DataFrame, rule: DuplicateBlockRule = DuplicateBlockRule()
) -> DataFrame:
    """Return the ``key`` of each document with duplicate blocks, and their zero-based line numbers in ``lines``."""
    signatures_df = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("key"), _build_signature_column(rule).alias("of")
    )
    signatures_df = materialize(
        signatures_df.select("key", "of.*").dropDuplicates(["key"]), "lines"
    )

    def slice_anchor_range(side: str, column: str, extra: int = 0) -> Column:
        # Anchors cover every line of a block, and each extends at most ``min_chars`` lines past its start position.
        start = col(f"{side}_from")
        stop = col(f"{side}_to") + 1 + rule.min_chars
        return F.slice(column, start + 1, stop - start + extra)

    earlier_df = signatures_df.select(col("key").alias("earlier"), "hashes")
    pairs_df = join_lookup(
        _find_candidate_pairs(signatures_df, rule), earlier_df, ["earlier"]
    )
    pairs_df = pairs_df.select(
        "key",
        "later_from",
        "later_to",
        slice_anchor_range("earlier", "hashes").alias("earlier_hashes"),
    )
    pairs_df = join_lookup(pairs_df, signatures_df.drop("anchors"), ["key"])
    later_cols = (
        slice_anchor_range("later", "hashes"),
        slice_anchor_range("later", "lengths"),
        slice_anchor_range("later", "numbers", 1),
    )
    duplicates_df = pairs_df.select(
        "key",
        explode(_align_lines(rule, col("earlier_hashes"), *later_cols)).alias("line"),
    )
    return duplicates_df.groupBy("key").agg(collect_set("line").alias("lines"))


def _find_candidate_pairs(
    signatures_df: DataFrame, rule: DuplicateBlockRule
) -> DataFrame:
    """Pair documents with earlier ones that share anchors, giving the first and last anchor position on each side."""
    anchors_df = signatures_df.select("key", inline("anchors"))
    first_occurrence = F.min(struct("key", "place")).alias("first")
    shared_df = (
        anchors_df.filter("is_new")
        .groupBy("anchor")
        .agg(first_occurrence, F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    matches_df = join_lookup(anchors_df, shared_df, ["anchor"]).filter(
        col("key") != col("first.key")
    )
    sections = [
        floor(col(position_col) / SECTION_LINES)
        for position_col in ("place", "first.place")
    ]
    return matches_df.groupBy(
        "key", col("first.key").alias("earlier"), array(*sections).alias("sections")
    ).agg(
        F.min("place").alias("later_from"),
        F.max("place").alias("later_to"),
        F.min("first.place").alias("earlier_from"),
        F.max("first.place").alias("earlier_to"),
    )


def _build_signature_column(rule: DuplicateBlockRule) -> Column:
    def compute_signatures(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchor_type = pa.struct(
            {"anchor": pa.int64(), "place": pa.int32(), "is_new": pa.bool_()}
        )
        element_types = {
            "hashes": pa.int64(),
            "lengths": pa.int32(),
            "numbers": pa.int32(),
            "anchors": anchor_type,
        }
        signature_type = pa.struct(
            {
                name: pa.list_(element_type)
                for name, element_type in element_types.items()
            }
        )
        return (
            pa.array(
                [_compute_line_signature(text, rule) for text in block.to_pylist()],
                signature_type,
            )
            for block in blocks
        )

    return map_text_blocks(compute_signatures, "text", _LINE_SIGNATURE_TYPE)


def _compute_line_signature(
    text: str, rule: DuplicateBlockRule
) -> tuple[list, list, list, list]:
    """Return the hashes, lengths, line number boundaries and anchors of the non-blank lines."""
    stripped = [line.strip() for line in text.split("\n")]
    line_numbers = [line_no for line_no, line in enumerate(stripped) if line]
    digests = [
        xxhash.xxh3_128_digest(stripped[line_no].encode()) for line_no in line_numbers
    ]
    lengths = [len(stripped[line_no]) + 1 for line_no in line_numbers]

    anchors, seen = [], set()
    for start, stop in _find_shortest_runs(lengths, rule.min_chars):
        anchor = _digest_to_long(xxhash.xxh3_64_digest(b"".join(digests[start:stop])))
        anchors.append((anchor, start, anchor not in seen))
        seen.add(anchor)
    return (
        list(map(_digest_to_long, digests)),
        lengths,
        [0, *line_numbers[1:], len(stripped)],
        anchors,
    )


def _find_shortest_runs(lengths: list[int], min_chars: int) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` of the shortest runs of at least ``min_chars`` starting and ending at each line.

    Every line in a block of that length is covered by a run inside the block, regardless of the surrounding lines.
    """
    offsets = list(accumulate(lengths, initial=0))
    runs = set()
    for pos in range(len(lengths)):
        runs.add((pos, bisect_left(offsets, offsets[pos] + min_chars, lo=pos + 1)))
        runs.add(
            (
                bisect_right(offsets, offsets[pos + 1] - min_chars, hi=pos + 1) - 1,
                pos + 1,
            )
        )
    return sorted(
        (start, stop) for start, stop in runs if start >= 0 and stop < len(offsets)
    )


def _digest_to_long(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _find_duplicate_positions(
    earlier: np.ndarray, later: np.ndarray, lengths: list[int], min_chars: int
) -> set[int]:
    """Return the positions in ``later`` covered by a block of at least ``min_chars`` that is also in ``earlier``."""
    earlier_hashes = earlier.tolist()
    later_hashes = later.tolist()
    long_blocks = (
        block
        for block in common_blocks(earlier_hashes, later_hashes)
        if sum(lengths[block.start : block.stop]) >= min_chars
    )
    positions = {pos for block in long_blocks for pos in block}
    earlier_set = set(earlier_hashes)
    # The diff can split a block by matching its short lines to other occurrences, so recheck the unmatched lines.
    if (
        unmatched := {
            pos
            for pos, line_hash in enumerate(later_hashes)
            if line_hash in earlier_set
        }
        - positions
    ):
        earlier_bytes = earlier.tobytes()
        for start, stop in _find_shortest_runs(lengths, min_chars):
            if (
                not unmatched.isdisjoint(range(start, stop))
                and later[start:stop].tobytes() in earlier_bytes
            ):
                positions.update(range(start, stop))
    return positions


def _align_lines(rule: DuplicateBlockRule, *columns: Column) -> Column:
    def find_duplicate_line_numbers(earlier, later, lengths, boundaries) -> list[int]:
        positions = _find_duplicate_positions(
            earlier, later, lengths.tolist(), rule.min_chars
        )
        return [
            line_no
            for pos in positions
            for line_no in range(boundaries[pos], boundaries[pos + 1])
        ]

    @arrow_udf("array<int>")
    def align_pairs(
        earlier: pa.Array, later: pa.Array, lengths: pa.Array, boundaries: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                find_duplicate_line_numbers,
                *map(to_vectors, (earlier, later, lengths, boundaries)),
            ),
            pa.list_(pa.int32()),
        )

    return align_pairs(*columns)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once, not once per remaining line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
