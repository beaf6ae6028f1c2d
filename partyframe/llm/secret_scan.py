"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from partyframe.llm.corpus import map_text_blocks
from partyframe.llm.decoders import (
    BASE64_RUN,
    PERCENT_ESCAPE,
    UNICODE_ESCAPE,
    Decoded,
    Span,
    unwrap,
)

# Secret patterns: a value assigned to a credential-like name, a cloud access key, and a long hexadecimal string.
PATTERNS = {
    "assign": rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": rb"(AKIA[A-Z0-9]{12,})",
    "hex": rb"([0-9a-f]{32,})",
}
MIN_VALUE_LENGTH = 8
UNSCANNED = "unscanned"
KINDS = (*PATTERNS, UNSCANNED)
MAX_DECODED_BYTES = 64 << 20

_DETECTORS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_PREFILTER_PATTERN = b"|".join(
    [*PATTERNS.values(), PERCENT_ESCAPE, UNICODE_ESCAPE, BASE64_RUN]
).decode()
_MIN_SECRET_LENGTH = len("token=") + MIN_VALUE_LENGTH
_SCAN_BUDGET_PER_BYTE = 256


class Secret(NamedTuple):
    """A finding, with code point offsets into the original text and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


def detect_secrets(
    text: Column | str, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> Column:
    """Return all :class:`Secret` findings in each text, sorted by start, kind and end. Null or empty text has none.

    A plaintext secret has no layers. A secret inside a compressed stream spans the whole stream. A stream that
    decompresses to more than ``max_decoded_bytes``, or twice that including nested content, is never reported as clean:
    it gets an ``unscanned`` finding, and the rest of the text is scanned normally. Duplicate rows get identical
    findings, and empty input produces no rows.
    """

    def find_secrets(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.list_(pa.string()),
        }
        for block in blocks:
            texts = block.cast(pa.large_binary())
            findings = [[]] * len(texts)
            for i in pc.indices_nonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ).to_pylist():
                findings[i] = scan(texts[i].as_py(), max_decoded_bytes)
            yield pa.array(findings, pa.list_(pa.struct(fields)))

    return map_text_blocks(
        find_secrets,
        text,
        "array<struct<kind: string, start: int, end: int, layers: array<string>>>",
    )


def scan(text: bytes, max_decoded_bytes: int = MAX_DECODED_BYTES) -> list[Secret]:
    """Scan one UTF-8 text, deduplicating findings by keeping the one with the fewest encoding layers."""
    findings = {}
    for kind, (start, end), layers in _scan_layers(text, max_decoded_bytes):
        key = start, KINDS.index(kind), end
        findings[key] = min(findings.get(key, layers), layers, key=len)
    if not findings:
        return []
    is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    char_offset = np.cumulative_sum(
        is_char_start, dtype=np.int32, include_initial=True
    ).item
    ordered = sorted(findings.items())
    return [
        Secret(KINDS[kind], char_offset(start), char_offset(end), layers)
        for (start, kind, end), layers in ordered
    ]


def _scan_layers(
    text: bytes, max_decoded_bytes: int
) -> Iterator[tuple[str, Span, list[str]]]:
    """Decode and scan nested layers depth-first until no unvisited layer remains.

    The stack holds the pending decodings of each layer on the current path. A layer is skipped if its bytes and origin
    were already seen at the same or a shallower depth, which indicates a cycle or the same steps in a different order.

    Work is budgeted per span of the original text. A span that exceeds its budget, such as a decompression bomb, is
    aborted and reported as unscanned without affecting the budget of any other span.
    """
    stack = [(None, iter([Decoded("text", text, lambda start, end: (start, end))]))]
    path: list[Decoded] = []
    min_depths = {}
    budget_used = Counter()
    aborted_spans = set()
    while stack:
        parent, decodings = stack[-1]
        layer = None if parent in aborted_spans else next(decodings, None)
        if layer is None:
            stack.pop()
            continue
        if len(layer.data) < _MIN_SECRET_LENGTH:
            continue
        path[len(stack) - 1 :] = [layer]
        origin = _to_original_span(path, (0, len(layer.data)))
        layers = [step.encoding for step in path[1:]]
        if budget_used[origin] > 2 * max_decoded_bytes + _SCAN_BUDGET_PER_BYTE * (
            origin[1] - origin[0]
        ):
            aborted_spans.add(origin)
            yield UNSCANNED, origin, layers
            continue
        budget_used[origin] += len(layer.data) + _SCAN_BUDGET_PER_BYTE * len(path)
        layer_key = origin, hashlib.sha256(layer.data).digest()
        if min_depths.get(layer_key, math.inf) <= len(path):
            continue
        min_depths[layer_key] = len(path)
        if layer.is_cut:
            yield UNSCANNED, origin, layers
        for kind, detector in _DETECTORS.items():
            for match in detector.finditer(layer.data):
                if len(match[1]) >= MIN_VALUE_LENGTH:
                    yield kind, _to_original_span(path, match.span()), layers
        stack.append(
            (origin if layers else None, unwrap(layer.data, max_decoded_bytes))
        )


def _to_original_span(path: Sequence[Decoded], span: Span) -> Span:
    for layer in reversed(path):
        span = layer.locate(*span)
    return span
