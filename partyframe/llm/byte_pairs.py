"""Byte-level BPE encoding and decoding.

Encoding applies the vocabulary's merges to a whole block of the corpus at once, as in training, instead of word by
word. Each task encodes the distinct words of its own texts, so words and tokens are never shuffled.
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from partyframe.llm.corpus import map_text_blocks, slice_by_size
from partyframe.llm.vocabulary import Vocabulary
from partyframe.llm.words import WordSplitter

REPLAY_BYTES = 6 << 20
_DECODE_BATCH_SIZE = 1 << 20
_NO_TOKEN = -1


def encode(spark: SparkSession, text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each full text as an array of int token ids. Null or empty text gives an empty array.

    Duplicate rows get identical ids, and an empty table produces no rows.
    """
    broadcast_vocab = spark.sparkContext.broadcast(tuple(vocabulary))

    def encode_texts(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(Vocabulary(*broadcast_vocab.value)).encode, blocks)

    return map_text_blocks(encode_texts, text, "array<int>", REPLAY_BYTES)


def decode(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id.

    The result is binary because a slice of a text's tokens may end in the middle of a multi-byte character.
    """
    broadcast_vocab = spark.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(Vocabulary(*broadcast_vocab.value))
        return map(
            decoder.decode,
            slice_by_size(batches, pc.list_value_length, _DECODE_BATCH_SIZE),
        )

    return decode_ids(ids)


def round_trip(
    spark: SparkSession, text: Column | str, vocabulary: Vocabulary
) -> Column:
    """Return a struct of the token ``ids`` from :func:`encode` and their ``decoded`` bytes.

    Decoding the encoded column gives the same result, but needs a second Python worker per task.
    """
    broadcast_vocab = spark.sparkContext.broadcast(tuple(vocabulary))

    def encode_and_decode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encoder = Encoder(local_vocab)
        decoder = Decoder(local_vocab)
        for ids in map(encoder.encode, blocks):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return map_text_blocks(
        encode_and_decode,
        text,
        "struct<ids: array<int>, decoded: binary>",
        REPLAY_BYTES,
    )


class Decoder:
    """Decodes blocks of token ids within one task."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_id = vocabulary.tokens | {
            token_id: text.encode() for text, token_id in vocabulary.special.items()
        }
        self._tokens = pa.array(
            [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Concatenate the token bytes for each list of ids."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        token_bytes = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = _lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
        )


class Encoder:
    """Encodes blocks of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._words_of = WordSplitter(vocabulary.kinds, vocabulary.special)
        self._unmerged = vocabulary.unmerged_words()
        self._byte_ids = np.array(vocabulary.byte_ids(), np.int32)
        self._merges = _MergeTable(vocabulary.merges)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct word once, then reassemble each text from its words' tokens."""
        words = self._words_of(texts)
        tokens = self._encode_words(words.distinct).take(words.uses)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(words.offsets), tokens.values
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        whole_word_ids = np.array(
            [self._unmerged.get(word, _NO_TOKEN) for word in words], np.int32
        )
        # A word that needs no merging gets a one-byte placeholder. A separator slot follows every word.
        word_bytes = [
            word if token_id == _NO_TOKEN else b" "
            for word, token_id in zip(words, whole_word_ids.tolist())
        ]
        word_starts = _lengths_to_offsets([len(word) + 1 for word in word_bytes])
        symbols = self._byte_ids[np.frombuffer(b" ".join([*word_bytes, b""]), np.uint8)]
        symbols[word_starts[1:] - 1] = _NO_TOKEN
        symbols[word_starts[:-1][whole_word_ids != _NO_TOKEN]] = whole_word_ids[
            whole_word_ids != _NO_TOKEN
        ]
        _MergeApplier(self._merges, symbols, word_starts).run()
        is_token = symbols != _NO_TOKEN
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(is_token)[word_starts], symbols[is_token]
        )


class _MergeTable:
    """Lookup tables from rank to merge and from token pair to rank."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.by_rank = merges
        merge_array = np.array(merges, np.int64).reshape(-1, 3)
        pair_keys = np.append(
            merge_array[:, 0] << 32 | merge_array[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pair_keys).astype(np.min_scalar_type(len(merges)))
        self._pairs = pair_keys[self._ranks]
        first_use_rank = {}
        for rank, (left, right, _) in enumerate(merges):
            first_use_rank.setdefault(left, rank)
            first_use_rank.setdefault(right, rank)
        # Training never orders a merge after one that uses its result, but an edited vocabulary can.
        self.out_of_order = {
            rank
            for rank, merge in enumerate(merges)
            if first_use_rank.get(merge[2], rank) < rank
        }

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs, and the ranks of their merges."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class _MergeApplier:
    """Applies all merges, in rank order, to a doubly linked list of the symbols of many words.

    An inverted index maps each merge rank to the positions where its pair starts. A merge visits only its own
    positions and indexes only the new pairs it forms with its two neighbours. Stale positions are skipped.
    """

    def __init__(
        self, merges: _MergeTable, symbols: np.ndarray, word_starts: np.ndarray
    ):
        self._merges = merges
        self._symbols = symbols
        self._word_starts = word_starts
        self._after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting_ranks: list[int] = []

    def run(self) -> None:
        symbols = self._symbols
        prev_links = self._before
        next_links = self._after
        self._post(np.flatnonzero(symbols != _NO_TOKEN).astype(np.int32))
        while self._waiting_ranks:
            rank = heappop(self._waiting_ranks)
            left, right, merged = self._merges.by_rank[rank]
            positions = np.sort(np.concatenate(self._positions.pop(rank)))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_links[positions]] == right)
            ]
            if not len(positions):
                continue
            if rank in self._merges.out_of_order:
                positions = self._first_of_each_word(positions)
            elif left == right:
                positions = self._without_overlaps(positions)
            right_positions = next_links[positions]
            next_positions = next_links[right_positions]
            symbols[positions], symbols[right_positions] = merged, _NO_TOKEN
            next_links[positions], prev_links[next_positions] = (
                next_positions,
                positions,
            )
            prev_positions = prev_links[positions]
            is_prev_unmerged = np.append(True, prev_positions[1:] != positions[:-1]) & (
                symbols[prev_positions] != _NO_TOKEN
            )
            self._post(np.concatenate([prev_positions[is_prev_unmerged], positions]))

    def _post(self, positions: np.ndarray) -> None:
        is_mergeable, ranks = self._merges.find(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        rank_starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[rank_starts].tolist(), pairwise([*rank_starts, len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._waiting_ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _first_of_each_word(self, positions: np.ndarray) -> np.ndarray:
        """Return the first position in each word and requeue the rest, as newly formed pairs may take priority."""
        is_first = (
            np.diff(np.searchsorted(self._word_starts, positions, "right"), prepend=0)
            > 0
        )
        self._post(positions[~is_first])
        return positions[is_first]


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    offsets[1:] = np.cumsum(lengths, dtype=np.int32)
    return offsets
