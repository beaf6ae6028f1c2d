"""A BM25 inverted index that uses block-max WAND to find every entry that meets a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). This implementation is vectorized:
the cursors of thousands of queries advance together as arrays, which amortizes the cost of each step.
"""

from typing import NamedTuple

import numpy as np

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 32
# Upper bounds are sums of floats. The tolerance stops rounding errors from pruning an entry exactly at the threshold.
_SCORE_TOLERANCE = 1e-7


def compute_term_weights(
    term_freq: np.ndarray,
    doc_freq: np.ndarray,
    length: np.ndarray,
    entries: int,
    mean_length: float,
) -> np.ndarray:
    """Compute BM25 weights from term and document frequencies. ``entries`` is the total number of entries."""
    idf = np.log1p((entries - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * length / mean_length))
    )


class InvertedIndex(NamedTuple):
    """Concatenated posting lists, with the maximum weight of each list and each block.

    Entry ids are less than ``end``. A posting's key is ``list_id * (end + 1) + entry``, so one binary search can
    advance any cursor. Each list ends with a zero-weight sentinel posting for ``end``, in its own block.
    """

    end: int
    terms: np.ndarray
    may_be_term: np.ndarray
    list_maxima: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_last_keys: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from postings of (well-mixed 64-bit term hash, entry, weight). At least one is required."""
        end = int(entries.max()) + 1
        unique_terms, list_ids = np.unique(terms, return_inverse=True)
        base_keys = np.arange(len(unique_terms)) * (end + 1)
        keys = np.concatenate([base_keys[list_ids] + entries, base_keys + end])
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.concatenate([weights, np.zeros(len(unique_terms))])[order]
        list_starts = np.searchsorted(keys, base_keys)
        offsets_in_list = np.arange(len(keys)) - list_starts[keys // (end + 1)]
        block_starts = np.flatnonzero(
            (offsets_in_list % POSTINGS_PER_BLOCK == 0) | (keys % (end + 1) == end)
        )
        may_be_term = np.zeros(16 << len(unique_terms).bit_length(), bool)
        may_be_term[unique_terms & (len(may_be_term) - 1)] = True
        list_maxima = np.maximum.reduceat(weights, list_starts)
        block_maxima = np.maximum.reduceat(weights, block_starts)
        block_last_keys = np.maximum.reduceat(keys, block_starts)
        return cls(
            end,
            unique_terms,
            may_be_term,
            list_maxima,
            keys,
            weights,
            block_last_keys,
            block_maxima,
        )

    def find_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``terms`` that have a posting list, and the ids of those lists."""
        indices = np.flatnonzero(self.may_be_term[terms & (len(self.may_be_term) - 1)])
        list_ids = np.searchsorted(self.terms, terms[indices]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[list_ids] == terms[indices]
        return indices[is_match], list_ids[is_match]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query id, entry, score) with a score of at least ``threshold``.

        The inputs are parallel arrays: query ``query_ids[i]`` searches posting list ``list_ids[i]``.
        """
        stride, results = self.end + 1, []
        pairs = np.sort(query_ids * len(self.terms) + list_ids)
        query_ids, list_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(self.terms)
        )
        cursors = np.searchsorted(self.keys, list_ids * stride)
        while len(cursors):
            cursors = cursors[
                np.argsort(query_ids * stride + self.keys[cursors] % stride)
            ]
            list_ids, entries = np.divmod(self.keys[cursors], stride)
            is_query_start = np.diff(query_ids, prepend=-1) > 0
            query_starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            # A query without a pivot is finished.
            max_weights = self.list_maxima[list_ids]
            cumulative_bounds = np.cumsum(max_weights)
            meets_threshold = (
                cumulative_bounds
                - (cumulative_bounds - max_weights)[query_starts][query_idx]
                >= threshold - _SCORE_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, self.end), query_starts
            )
            is_active = pivots[query_idx] < self.end
            to_advance = np.flatnonzero(is_active & (entries <= pivots[query_idx]))
            base_keys = list_ids[to_advance] * stride

            # The block maxima at the pivot give a tighter bound. If it is below the threshold, the range of entries
            # those blocks cover can be skipped.
            blocks = np.searchsorted(
                self.block_last_keys, base_keys + pivots[query_idx[to_advance]]
            )
            is_candidate = (
                np.bincount(
                    query_idx[to_advance], self.block_maxima[blocks], len(query_starts)
                )
                >= threshold - _SCORE_TOLERANCE
            )
            skip_targets = entries.copy()
            skip_targets[to_advance] = np.minimum(
                self.block_last_keys[blocks] - base_keys + 1, self.end
            )

            should_score = is_candidate & (entries[query_starts] == pivots)
            to_score = to_advance[should_score[query_idx[to_advance]]]
            scores = np.bincount(
                query_idx[to_score], self.weights[cursors[to_score]], len(query_starts)
            )
            hits = np.flatnonzero(should_score & (scores >= threshold))
            results += zip(
                query_ids[query_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            targets = np.where(
                is_candidate,
                pivots + should_score,
                np.minimum.reduceat(skip_targets, query_starts),
            )
            cursors[to_advance] = np.searchsorted(
                self.keys, base_keys + targets[query_idx[to_advance]]
            )
            is_active &= self.keys[cursors] % stride < self.end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return results
