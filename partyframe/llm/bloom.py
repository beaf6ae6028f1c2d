"""A Spark-built Bloom filter over well-mixed 64-bit hashes. False positives are possible; false negatives are not."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

BITS_PER_HASH = 32
# The filter is broadcast, so its size is capped at 16 MB. Beyond that, more hashes only raise the false positive rate.
MAX_WORDS = 1 << 21
_NUM_PROBES = 8


def build(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter, as an array of 64-bit words, from a single-column DataFrame of hashes."""
    words = np.zeros(
        min(hashes_df.count() * BITS_PER_HASH // 64 + 1, MAX_WORDS), np.int64
    )
    num_words = len(words)

    def compute_bit_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(_NUM_PROBES):
                yield pa.record_batch(
                    list(_locate_probe_bits(batch[0].to_numpy(), probe, num_words)),
                    names=["word", "mask"],
                )

    masks = (
        hashes_df.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
        .groupBy("word")
        .agg(bit_or("mask"))
        .toArrow()
    )
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return words


def find(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices, in ascending order, of the ``hashes`` that the filter might contain."""
    indices = np.arange(len(hashes))
    for probe in range(_NUM_PROBES):
        word_indices, masks = _locate_probe_bits(hashes[indices], probe, len(words))
        indices = indices[words[word_indices] & masks != 0]
    return indices


def _locate_probe_bits(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask for one probe, using double hashing on its two 32-bit halves."""
    word_indices, bit_offsets = np.divmod(
        ((hashes >> 32) + probe * (hashes & 0xFFFFFFFF | 1)) % (64 * num_words), 64
    )
    return word_indices, 1 << bit_offsets
