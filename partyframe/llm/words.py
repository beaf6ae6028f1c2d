"""Pre-tokenization: split a batch of texts into the words that a byte-level tokenizer encodes independently.

Words are the matches of ``SPLIT_PATTERN``. A word boundary depends only on a few neighboring characters, so boundary
detection is vectorized over the whole batch, and only the distinct words are converted to Python objects.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)


class Words(NamedTuple):
    """Dictionary-encoded words: ``uses`` indexes into ``distinct``, and ``offsets`` delimits the texts in ``uses``."""

    distinct: list[bytes]
    uses: np.ndarray
    offsets: np.ndarray


def build_character_classes() -> np.ndarray:
    """Classify every code point as a letter, digit, whitespace or other symbol, matching the tokenizer libraries."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    # ``regex`` uses a newer Unicode version than the tokenizer libraries, which use the same version as Arrow.
    code_points = np.flatnonzero((char_classes == _LETTER) | (char_classes == _DIGIT))
    is_assigned = pc.utf8_is_printable(
        pa.array(map(chr, code_points), pa.string())
    ).to_numpy(zero_copy_only=False)
    char_classes[code_points[~is_assigned]] = _SIGN
    return char_classes


class WordSplitter:
    """Splits batches of non-null texts into words within one task. Each special token is a separate word."""

    def __init__(self, kinds: np.ndarray, special: Iterable[str] = ()):
        self._kinds = kinds
        longest_first = sorted(map(str.encode, special), key=len, reverse=True)
        self._special = (
            regex.compile(b"|".join(map(regex.escape, longest_first)))
            if longest_first
            else None
        )

    def __call__(self, texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_binary())
        data = b"".join(texts.to_pylist())
        text_offsets = np.cumulative_sum(
            pc.binary_length(texts).to_numpy(), include_initial=True
        )
        special_spans = np.array(
            list(self._special_spans(data, text_offsets)), np.int64
        ).reshape(-1, 2)

        # Both ends of every text and special token are hard boundaries that no splitting rule looks across.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[special_spans] = True
        is_start = _find_run_starts(
            np.frombuffer(data, np.uint8), self._kinds_of_bytes(data), is_boundary
        )
        _mark_contractions(np.frombuffer(data, np.uint8), is_boundary, is_start)
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start)
        words = pa.Array.from_buffers(
            texts.type,
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Words(
            distinct_words,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    def _special_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special and self._special.search(data):
            for start, end in pairwise(text_offsets.tolist()):
                yield from (
                    match.span() for match in self._special.finditer(data, start, end)
                )

    def _kinds_of_bytes(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        is_multibyte = byte_values >= 0x80
        code_points = np.frombuffer(
            byte_values[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[is_multibyte] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _find_run_starts(
    data: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask marking the start of each run of one character class.

    The last whitespace character before a run is a separate word, unless it is a space, which prefixes the run.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:]
    is_start[1:] &= ~(is_last_whitespace & (data == ord(" ")))
    # A whitespace character is at most three bytes in UTF-8, so its leading byte is at most two positions back.
    is_continuation_byte = data & 0xC0 == 0x80
    for _ in range(2):
        is_last_whitespace[:-1] |= is_last_whitespace[1:] & is_continuation_byte[1:]
    is_start[:-1] |= is_last_whitespace & ~is_continuation_byte
    return is_start


def _mark_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    """Update ``is_start`` in place so that each contraction whose apostrophe starts a word is a separate word."""
    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
