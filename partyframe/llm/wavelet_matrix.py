"""Wavelet matrix for vectorized rank and select queries on a sequence over a small alphabet.

See Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). It uses two bits per position for each symbol bit,
whereas a table of cumulative counts would use 64 bits per position for each symbol in the alphabet.
"""

from collections.abc import Sequence

import numpy as np


class _BitVector:
    """Bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.cumulative_sum(
            np.bitwise_count(self._words), dtype=np.int64, include_initial=True
        )
        self._zeros = len(bits) - self._before[-1]

    def follow(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions to the next level along the ``bit`` branch, where zeros are stably partitioned before ones."""
        word_index = positions >> 6
        bit_offset = (positions & 63).astype(np.uint64)
        ones_before = self._before[word_index] + np.bitwise_count(
            self._words[word_index] & ((1 << bit_offset) - 1)
        )
        return self._zeros + ones_before if bit else positions - ones_before


class WaveletMatrix:
    """One bit vector per symbol bit, most significant first. Each level is stably partitioned by the previous bit."""

    def __init__(self, symbols: np.ndarray, bit_width: int) -> None:
        self._rows = {}
        for bit_index in reversed(range(bit_width)):
            is_set = symbols & (1 << bit_index) > 0
            self._rows[bit_index] = _BitVector(is_set)
            if bit_index:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        self._firsts = [
            self._follow(symbol, np.zeros(1, np.int64))
            for symbol in range(1 << bit_width)
        ]

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        return sum(
            self._follow(symbol, positions) - self._firsts[symbol] for symbol in symbols
        )

    def select(
        self,
        symbols: Sequence[int],
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search for the position of the occurrence with each zero-based rank, capped at ``high``."""
        while (low < high).any():
            mid = (low + high + 1) // 2
            exceeds_rank = self.rank(symbols, mid) > ranks
            low = np.where(exceeds_rank, low, mid)
            high = np.where(exceeds_rank, mid - 1, high)
        return low

    def _follow(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for bit_index, bit_vector in self._rows.items():
            positions = bit_vector.follow(positions, symbol >> bit_index & 1)
        return positions
