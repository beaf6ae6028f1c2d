"""Count BPE tokens without materializing the token sequences."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from partyframe.llm.corpus import BATCH_BYTES, map_text_blocks
from partyframe.llm.vocabulary import Vocabulary
from partyframe.llm.words import WordSplitter

REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64


def token_count(
    spark: SparkSession, text: Column | str, vocabulary: Vocabulary
) -> Column:
    """Return the token count of each full text, or 0 for null or empty text.

    Requires no shuffle. Duplicate rows get the same count, and empty input produces no rows.
    """
    broadcast_vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))

    def count_tokens(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TokenCounter(Vocabulary(*broadcast_vocabulary.value)).count, blocks)

    return map_text_blocks(count_tokens, text, "bigint", BATCH_BYTES)


class TokenCounter:
    """Counts tokens in batches of texts within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._words_of = WordSplitter(vocabulary.kinds, vocabulary.special)
        self._lengths = TokenCountCache(vocabulary)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens once per distinct word, then sum the counts for each text."""
        words = self._words_of(texts)
        token_counts = np.fromiter(
            map(self._lengths.__getitem__, words.distinct), np.int64
        )
        return pa.array(
            np.diff(
                np.cumulative_sum(token_counts[words.uses], include_initial=True)[
                    words.offsets
                ]
            )
        )


class TokenCountCache(dict):
    """Bounded cache of per-word token counts, computed as byte length minus the number of BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids()
        self._unmerged = vocabulary.unmerged_words()
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._merges = vocabulary.merges

    def __missing__(self, word: bytes) -> int:
        num_tokens = (
            1 if word in self._unmerged else len(word) - self._count_merges(word)
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = num_tokens
        return num_tokens

    def _count_merges(self, data: bytes) -> int:
        """Apply all BPE merges to a linked list of symbols and return the number of merges.

        The lowest-ranked pair is merged first, with ties broken left to right. Stale heap entries are skipped when
        popped (lazy deletion), so a word of n bytes takes O(n log n) time.
        """
        get_rank = self._ranks.get
        merges = self._merges
        byte_ids = self._byte_ids
        symbols = [byte_ids[byte] for byte in data]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, since index -1 wraps to the last element.
        symbols.append(None)
        prev_links = list(range(-1, len(data)))
        next_links = list(range(1, len(data) + 1))
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, None
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return num_merges
