"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, using word bigrams as terms. Every passage of every document is run as a query.
Items scoring above a threshold become candidates, and each is verified by its question and answer overlap with the text.
The index is broadcast, so documents are scanned without a shuffle. A benchmark too large for one index is searched in
shards, after a Bloom filter rules out documents that share no n-gram with any item.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from partyframe.arrow import to_vectors
from partyframe.llm import bloom
from partyframe.llm.bm25 import InvertedIndex, compute_term_weights
from partyframe.llm.corpus import map_text_blocks
from partyframe.operators.joins import concat, join_lookup
from partyframe.operators.ordering import first_per_key
from partyframe.storage.workspace import materialize

# Longer items are indexed as overlapping chunks of up to this many terms. Passages are sliding windows with this stride
# and twice this length, so any chunk that appears in a document falls entirely within one passage.
TERMS_PER_PIECE = 64
# Approximate maximum number of terms per broadcast index. Larger benchmarks are split into shards.
TERMS_PER_INDEX = 1_000_000
_CHARS_AT_ONCE = 1 << 21

_LEAK = "struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>"
_POSTING_COLUMNS = ["item", "piece", "length", "term", "frequency", "places"]
_ANSWER_MARKER = re.compile(r"\banswer\s*:|^A:|\?", re.IGNORECASE | re.MULTILINE)
# Scripts written without spaces, where each character is treated as a word: Thai and Lao, kana, and CJK ideographs.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
_WORD_END = re.compile(
    r"[\W_%s]"
    % "".join(f"{chr(start)}-{chr(stop - 1)}" for start, stop in _UNSPACED_SCRIPTS)
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a benchmark item has leaked into a document.

    Attributes:
        min_score: Retrieval threshold, as a fraction of an item chunk's score against itself. Lowered if necessary
            to the score of the chunk's lowest-scoring excerpt of ``min_part_words`` words.
        run_words: N-gram size. A word overlaps if it is in an n-gram shared by the item and the document.
        min_overlap: Fraction of both the question and the answer that must overlap for a full leak.
        min_words: Minimum total overlapping words for a full leak. A shorter item has leaked if it appears in full,
            unless it has fewer than ``run_words`` words.
        min_part_overlap: Fraction of either the question or the answer that must overlap for a partial leak.
        min_part_words: Minimum total overlapping words for a partial leak. This many consecutive words count as a
            leak regardless of the overlap fraction.
        max_holders: N-grams found in more distinct items than this, such as boilerplate instructions, are ignored
            for partial leaks.
    """

    min_score: float = 0.15
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    min_part_overlap: float = 0.3
    min_part_words: int = 13
    max_holders: int = 3

    def __post_init__(self) -> None:
        if not 2 <= self.min_part_words <= TERMS_PER_PIECE:
            raise ValueError(f"min_part_words must be from 2 to {TERMS_PER_PIECE}")

    def overlaps(
        self, item: np.ndarray, split: int, text: np.ndarray, common: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if ``item`` has leaked into ``text``, otherwise ``None``.

        Both are arrays of word hashes, and the answer starts at index ``split``. ``common`` holds the n-grams that are
        too frequent to identify an item. An empty question or answer is not required to overlap.
        """

        def compute_overlap(
            n: int, ignored: np.ndarray
        ) -> tuple[int, list[float | None]]:
            ngrams = _runs(item, n)
            match_starts = np.flatnonzero(
                np.isin(ngrams, _runs(text, n)) & ~np.isin(ngrams, ignored)
            )
            is_covered = np.zeros(len(item), bool)
            is_covered[match_starts[:, None] + np.arange(n)] = True
            return is_covered.sum(), [
                part.mean() if len(part) else None
                for part in np.split(is_covered, [split])
            ]

        word_count, ratios = compute_overlap(self.run_words, common[:0])
        if word_count >= self.min_words and all(
            r is None or r >= self.min_overlap for r in ratios
        ):
            return ratios
        if len(item) < self.min_part_words:
            return (
                ratios
                if word_count and compute_overlap(len(item), common[:0])[0]
                else None
            )
        if word_count < self.min_part_words:
            return None
        rare_count, rare_ratios = compute_overlap(self.run_words, common)
        is_partial = (
            rare_count >= self.min_part_words
            and max(r or 0 for r in rare_ratios) >= self.min_part_overlap
        )
        return (
            ratios
            if is_partial or compute_overlap(self.min_part_words, common)[0]
            else None
        )


class _SearchPlan(NamedTuple):
    """One leak detection column over ``text`` per index shard, plus a prefilter predicate if there are several."""

    shares: Iterator[Column]
    is_suspect: Column | None


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_terms: int = TERMS_PER_INDEX,
) -> DataFrame:
    """Return one row per leaked benchmark item for each row of ``docs``.

    The columns are ``doc_id``, ``item_id``, the best passage's ``score``, ``question_overlap`` and ``answer_overlap``.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer``, or ``text``. In ``text``, the answer follows
    the last "Answer:", "A:" or question mark, and defaults to the last third of the words. Case, punctuation and
    whitespace are ignored. Null texts, empty texts and empty tables match nothing. Duplicate items count once.
    """
    leak_columns, is_candidate = _prepare_search(benchmark, rule, index_terms)
    if is_candidate is not None:
        docs = materialize(
            docs.select("doc_id", "text").filter(is_candidate), "suspects"
        )
    shard_results = [docs.select("doc_id", inline(leaks)) for leaks in leak_columns]
    return concat(
        shard_results
        or [docs.select("doc_id", inline(lit(None).cast(f"array<{_LEAK}>")))]
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_terms: int = TERMS_PER_INDEX,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, keeping all columns. Documents are not shuffled."""
    leak_columns, is_candidate = _prepare_search(benchmark, rule, index_terms)
    if is_candidate is None:
        return next((docs.filter(size(leaks) == 0) for leaks in leak_columns), docs)
    candidates = docs.filter(is_candidate)
    for leaks in leak_columns:
        # Materialize between scans so that a task never holds more than one index.
        candidates = materialize(candidates, "suspects").filter(size(leaks) == 0)
    return docs.filter(~is_candidate).union(candidates)


class _WordHasher:
    """Tokenizes texts into lowercase alphanumeric words and hashes each word to 64 bits."""

    def __init__(self):
        self._kinds = np.strings.isalnum(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        ).astype(np.uint8)
        for start, stop in _UNSPACED_SCRIPTS:
            self._kinds[start:stop] *= 2
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes of all texts as one flat array, and each text's offset into it."""
        lowered = [f" {text.lower()}" for text in texts]
        joined = "".join(lowered)
        start = 0
        words = []
        starts = []
        while start < len(joined):
            boundary = _WORD_END.search(joined, start + _CHARS_AT_ONCE)
            stop = boundary.start() if boundary else len(joined)
            hashes, positions = self._of_piece(joined[start:stop])
            words.append(hashes)
            starts.append(positions + start)
            start = stop
        return np.concatenate(words), np.searchsorted(
            np.concatenate(starts), np.cumsum([0, *map(len, lowered)])
        )

    def _of_piece(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes and start offsets for a chunk of text that was split on word boundaries."""
        chars = np.frombuffer(f" {chunk}".encode("utf-32-le"), np.uint32)
        if len(chars) > len(self._powers):
            bases = (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
            self._powers, self._inverses = (
                np.cumprod(np.full(len(chars), base, np.uint64)) for base in bases
            )
        classes = self._kinds.take(chars)
        starts = (
            np.flatnonzero((classes[1:] > 0) & (classes[1:] * classes[:-1] != 1)) + 1
        )
        # Polynomial hash. Dividing by the weight of a word's first character makes its hash position-independent.
        sums = (
            np.add.reduceat(chars * (classes > 0) * self._powers[: len(chars)], starts)
            * self._inverses[starts]
        )
        return _mix_hashes(sums), starts - 1

    def of_item(self, question: str, answer: str | None) -> tuple[np.ndarray, int]:
        """Return an item's word hashes and question word count. A ``None`` answer is extracted from ``question``."""
        if answer is None and (markers := list(_ANSWER_MARKER.finditer(question))):
            question, answer = (
                question[: markers[-1].end()],
                question[markers[-1].end() :],
            )
        words, offsets = self([question, answer or ""])
        return words, len(words) - len(words) // 3 if answer is None else offsets[1]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_MULTIPLIER)
    return hashes ^ hashes >> np.uint64(29)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of each n-gram of ``length`` words."""
    hashes = words
    for offset in range(1, length):
        hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + words[offset:]
    return hashes.view(np.int64)


def _build_postings(
    rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one posting per distinct term in each item chunk, with the term's positions as a bitmask in ``places``.

    Chunks overlap so that any excerpt of ``min_part_words`` words falls entirely within one chunk.
    """
    overlap = rule.min_part_words - 2
    for batch in batches:
        rows = []
        for item, words in zip(batch["item"].to_pylist(), to_vectors(batch["words"])):
            terms = _runs(words.view(np.uint64), 2)
            num_chunks = (
                max(1, math.ceil((len(terms) - overlap) / (TERMS_PER_PIECE - overlap)))
                if len(terms)
                else 0
            )
            for chunk_id in range(num_chunks):
                start, stop = (
                    max(0, len(terms) - overlap) * i // num_chunks
                    for i in (chunk_id, chunk_id + 1)
                )
                chunk = np.unique_all(terms[start : stop + overlap])
                position_masks = np.zeros(len(chunk.values), np.int64)
                length = len(chunk.inverse_indices)
                np.bitwise_or.at(
                    position_masks, chunk.inverse_indices, 1 << np.arange(length)
                )
                rows.append(
                    np.broadcast_arrays(
                        item,
                        chunk_id,
                        length,
                        chunk.values,
                        chunk.counts,
                        position_masks,
                    )
                )
        if rows:
            yield pa.record_batch(list(np.hstack(rows)), names=_POSTING_COLUMNS)


def _tokenize_items(
    rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's word hashes (``words``), answer start index (``split``) and n-gram hashes (``runs``)."""
    hasher = _WordHasher()
    dtype = pa.list_(pa.int64())
    for batch in batches:
        words, splits = zip(
            *map(
                hasher.of_item,
                batch["question"].to_pylist(),
                batch["answer"].to_pylist(),
            )
        )
        ngrams = [
            np.append(_runs(item, rule.run_words), _runs(item, rule.min_part_words))
            for item in words
        ]
        columns = [
            pa.array([item.view(np.int64) for item in words], dtype),
            np.array(splits),
            pa.array(ngrams, dtype),
        ]
        yield pa.record_batch(
            [batch["item_id"], *columns], ["item_id", "words", "split", "runs"]
        )


def _prepare_search(
    benchmark: DataFrame, rule: LeakRule, index_terms: int
) -> _SearchPlan:
    """Partition the items into bounded shards, which are indexed one at a time using global BM25 statistics."""
    has_qa_columns = {"question", "answer"} <= set(benchmark.columns)
    question = coalesce("question" if has_qa_columns else "text", lit(""))
    answer = coalesce("answer", lit("")) if has_qa_columns else lit(None).cast("string")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        question.alias("question"),
        answer.alias("answer"),
    )
    schema = "item_id bigint, words array<bigint>, split bigint, runs array<bigint>"
    items = items.mapInArrow(partial(_tokenize_items, rule), schema).withColumn(
        "item", xxhash64("item_id", "words")
    )
    items = materialize(first_per_key(items, ["item"], ["split"]), "items")
    schema = ", ".join(f"{name} bigint" for name in _POSTING_COLUMNS)
    postings = materialize(
        items.select("item", "words").mapInArrow(
            partial(_build_postings, rule), schema
        ),
        "postings",
    )
    num_chunks, num_terms = postings.agg(
        count_distinct("item", "piece"), F.sum("frequency")
    ).first()
    posting_stats = join_lookup(
        postings, postings.groupBy("term").agg(count("*").alias("holders")), ["term"]
    )

    ngrams = items.withColumn("wording", xxhash64("words")).select(
        "item", "wording", explode("runs").alias("run")
    )
    common = (
        ngrams.groupBy("run")
        .agg(count_distinct("wording").alias("n"))
        .filter(col("n") > rule.max_holders)
    )
    common = (
        join_lookup(ngrams, common, ["run"], "left_semi")
        .groupBy("item")
        .agg(collect_set("run").alias("common"))
    )
    enriched_items = items.join(common, "item", "left").withColumn(
        "common", coalesce("common", array())
    )

    def iter_leak_columns() -> Iterator[Column]:
        for shard in range(num_shards):
            is_in_shard = pmod("item", lit(num_shards)) == shard
            table = (
                posting_stats.filter(is_in_shard)
                .toArrow()
                .sort_by([("item", "ascending"), ("term", "ascending")])
            )
            if table.num_rows:
                shard_items = enriched_items.filter(is_in_shard).drop("runs").toArrow()
                words, common_ngrams = (
                    to_vectors(shard_items[name].combine_chunks())
                    for name in ("words", "common")
                )
                keys, ids, splits = (
                    shard_items[name].to_pylist()
                    for name in ("item", "item_id", "split")
                )
                items_by_key = dict(zip(keys, zip(ids, words, splits, common_ngrams)))
                index, entries = _build_index(
                    table, num_chunks, num_terms / num_chunks, rule
                )
                yield _build_leak_column(
                    broadcast((tuple(index), entries, items_by_key)), rule
                )

    num_shards = math.ceil((num_terms or 0) / index_terms)
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    prefilter = (
        _build_prefilter_column(broadcast(bloom.build(ngrams.select("run"))), rule)
        if num_shards > 1
        else None
    )
    return _SearchPlan(iter_leak_columns(), prefilter)


def _build_prefilter_column(bloom_filter: Broadcast, rule: LeakRule) -> Column:
    """Build a predicate for whether ``text`` may contain an n-gram in the Bloom filter, as every leak must."""

    def flag_candidates(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = _WordHasher()
        for block in blocks:
            words, offsets = hasher(block.to_pylist())
            positions = bloom.find(bloom_filter.value, _runs(words, rule.run_words))
            yield pa.array(np.diff(np.searchsorted(positions, offsets)) > 0)

    return map_text_blocks(flag_candidates, "text", "boolean")


def _build_index(
    postings: pa.Table, num_chunks: int, mean_length: float, rule: LeakRule
) -> tuple[InvertedIndex, list[tuple[int, float]]]:
    """Build an inverted index of item chunks, with weights scaled so that a score of 1 retrieves a chunk.

    Also return each chunk's item key and retrieval threshold, as a fraction of the chunk's score against itself.
    """
    columns = {name: postings[name].to_numpy() for name in postings.column_names}
    chunk_keys, entries = np.unique(
        np.column_stack([columns["item"], columns["piece"]]),
        axis=0,
        return_inverse=True,
    )
    weights = compute_term_weights(
        columns["frequency"],
        columns["holders"],
        columns["length"],
        num_chunks,
        mean_length,
    )
    weights /= np.bincount(entries, weights)[entries]

    thresholds = np.full(len(chunk_keys), rule.min_score)
    span_terms = rule.min_part_words - 1
    for start in range(TERMS_PER_PIECE - span_terms + 1):
        is_in_span = (
            columns["places"] >> np.clip(columns["length"] - span_terms, 0, start)
            & (1 << span_terms) - 1
            != 0
        )
        thresholds = np.minimum(
            thresholds, np.bincount(entries, weights * is_in_span) * (1 - 1e-9)
        )
    index = InvertedIndex.build(columns["term"], entries, weights / thresholds[entries])
    return index, list(zip(chunk_keys[:, 0].tolist(), thresholds.tolist()))


def _build_leak_column(broadcast_shard: Broadcast, rule: LeakRule) -> Column:
    def detect_leaks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index_arrays, entries, items = broadcast_shard.value
        scanner = _LeakScanner(
            InvertedIndex(*index_arrays), entries, items, rule, _WordHasher()
        )
        metric_fields = dict.fromkeys(
            ["score", "question_overlap", "answer_overlap"], pa.float64()
        )
        result_type = pa.list_(pa.struct({"item_id": pa.int64(), **metric_fields}))
        return (
            pa.array(scanner.scan(block.to_pylist()), result_type) for block in blocks
        )

    return map_text_blocks(detect_leaks, "text", f"array<{_LEAK}>")


@dataclass(frozen=True)
class _LeakScanner:
    """Retrieves candidate items and verifies their overlap within a single task."""

    index: InvertedIndex
    entries: list[tuple[int, float]]
    items: dict[int, tuple[int, np.ndarray, int, np.ndarray]]
    rule: LeakRule
    hasher: _WordHasher

    def scan(self, texts: Sequence[str]) -> list[list[tuple]]:
        words, offsets = self.hasher(texts)
        leaks = [[] for _ in texts]
        for (row, item), (start, stop, score) in sorted(
            self._retrieve(words, offsets).items()
        ):
            item_id, item_words, split, common = self.items[item]
            context = words[offsets[row] : offsets[row + 1]][
                max(0, start - len(item_words)) : stop + len(item_words)
            ]
            if overlaps := self.rule.overlaps(
                item_words.view(np.uint64), split, context, common
            ):
                leaks[row].append((item_id, score, *overlaps))
        return leaks

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int, float]]:
        """Map each candidate (text index, item key) pair to the word span and best score of its matching passages."""
        positions, posting_lists = self.index.find_lists(_runs(words, 2))
        rows = np.searchsorted(offsets, positions, "right") - 1
        is_within_text = positions + 1 < offsets[rows + 1]
        positions = positions[is_within_text]
        posting_lists = posting_lists[is_within_text]
        rows = rows[is_within_text]
        windows = (positions - offsets[rows]) // TERMS_PER_PIECE
        max_windows = len(words) // TERMS_PER_PIECE + 1
        passages = (
            np.concatenate([windows, np.maximum(windows - 1, 0)])
            + np.tile(rows, 2) * max_windows
        )

        candidates = {}
        for passage, entry, score in self.index.search(
            passages, np.tile(posting_lists, 2), 1.0
        ):
            item, threshold = self.entries[entry]
            row, window = divmod(passage, max_windows)
            start = window * TERMS_PER_PIECE
            stop = (window + 2) * TERMS_PER_PIECE
            min_start, max_stop, best_score = candidates.get(
                (row, item), (start, stop, 0.0)
            )
            candidates[row, item] = (
                min(min_start, start),
                max(max_stop, stop),
                max(best_score, score * threshold),
            )
        return candidates
