"""Byte-level BPE vocabularies, read from a ``.tiktoken`` file of ranks or a ``.json`` file of merges."""

import base64
import json
import math
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from partyframe.llm.words import build_character_classes
from partyframe.storage import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes that a JSON vocabulary maps to the same code point. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Their size depends on the vocabulary file, not the corpus, so they can be broadcast.

    Attributes:
        tokens: Mapping from token ID to token bytes.
        merges: The left, right and merged token IDs of each merge, in ascending rank order.
        special: Mapping from special token to ID. These strings are always encoded as a single token.
        whole_words: Whether words already in the vocabulary are encoded directly, skipping BPE merges.
        kinds: The character class (letter, digit, whitespace or other) of each code point, for pre-tokenization.
    """

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    whole_words: bool
    kinds: np.ndarray

    def byte_ids(self) -> list[int]:
        """Return the token ID of each byte value."""
        byte_to_id = {
            token[0]: token_id
            for token_id, token in self.tokens.items()
            if len(token) == 1
        }
        return [byte_to_id[byte] for byte in range(256)]

    def unmerged_words(self) -> dict[bytes, int]:
        """Return a word-to-ID mapping for the words that are encoded as a single token without merging."""
        word_to_id = (
            {token: token_id for token_id, token in self.tokens.items()}
            if self.whole_words
            else {}
        )
        return word_to_id | {
            text.encode(): token_id for text, token_id in self.special.items()
        }


def load_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Load a vocabulary file from any directory accessible to Spark, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ[TOKENIZER_DIR_ENV_VAR]
    directory_uri = (
        directory if "://" in directory else f"file://{os.path.abspath(directory)}"
    )
    if not filename.endswith((".tiktoken", ".json")):
        raise ValueError(f"{filename} is neither a .tiktoken nor a .json vocabulary")
    content = filesystem.read_text(spark, filesystem.join(directory_uri, filename))
    return parse_merges(content) if filename.endswith(".json") else parse_ranks(content)


def parse_ranks(content: str) -> Vocabulary:
    """Parse a tiktoken vocabulary. Each line holds a base64-encoded token and its rank, which is also its ID."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    ranked_pairs = (
        (_find_final_merge(token, ranks), rank)
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
    )
    merges = [
        (ranks[pair[0]], ranks[pair[1]], rank) for pair, rank in ranked_pairs if pair
    ]
    return Vocabulary(
        {rank: token for token, rank in ranks.items()},
        merges,
        {},
        True,
        build_character_classes(),
    )


def parse_merges(content: str) -> Vocabulary:
    """Parse the JSON config of a plain byte-level BPE tokenizer. Raise ``ValueError`` for other tokenizer types."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported, without normalising, prefixes or suffixes"
        )
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    token_to_id = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        tokens={
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in token_to_id.items()
        },
        merges=[
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        special={token["content"]: token["id"] for token in added_tokens},
        whole_words=model.get("ignore_merges", False),
        kinds=build_character_classes(),
    )


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """Run BPE on a token's bytes and return the final pair, or ``None`` if they do not reduce to two parts.

    A ranks file allows any two parts that form a token to merge. However, merges within a byte span happen in the same
    order regardless of the surrounding bytes, so this is the only pair that can produce the token.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] == math.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts if len(parts) == 2 else None
