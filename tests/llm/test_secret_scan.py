"""Tests for detecting plaintext and encoded secrets. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import re
import zlib
from itertools import product
from urllib.parse import quote_plus

import pytest
import zstandard

from partyframe.llm import queries, secret_scan
from partyframe.llm.decoders import Decoded, unwrap
from partyframe.llm.secret_scan import scan, detect_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, documents
from tests.support import read_rows

SECRET = b'Api_Key = "made-up.value1'
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
ENCODINGS = {
    "percent": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "form": lambda data: quote_plus(data).encode(),
    "backslash": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "json": lambda data: json.dumps(data.decode()).encode(),
    "html": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "unpadded": lambda data: b"key_x"
    + base64.urlsafe_b64encode(b"\xff\xfe " + data).rstrip(b"="),
    "wrapped": lambda data: base64.encodebytes(b"." * 50 + data),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data + b" " * 99)),
}


def plain_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_plaintext_secret_spans_use_code_point_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é\U0001f331 PASSWORD: '{'0f' * 16}' AKIA{'X' * 12} AKIA{'X' * 11} {'0f' * 15}",
        "token=token= abcdefgh, to\u212aen=abcdefgh, \u017fecret=abcdefgh, passwd=1234567",
        "é " * 600_000 + SECRET.decode(),
    ]
    actual = collect_column_by_id(documents(spark, texts), detect_secrets("text"))
    assert [
        [tuple(span[:3]) for span in spans if not span.layers] for spans in actual
    ] == list(map(plain_spans, texts))


def test_detects_secrets_under_every_pair_of_nested_encodings(spark):
    pairs = list(product(ENCODINGS, repeat=2))
    encoded = [
        ENCODINGS[outer](ENCODINGS[inner](SECRET)).decode() for outer, inner in pairs
    ]
    actual = collect_column_by_id(
        documents(spark, [f"é, {text} , more" for text in encoded]),
        detect_secrets("text"),
    )
    for pair, text, spans in zip(pairs, encoded, actual):
        assert any(span.kind == "assign" for span in spans), pair
        assert all(3 <= span.start < span.end <= 3 + len(text) for span in spans), pair


def test_decoded_spans_map_to_source_offsets():
    aligned_secret = SECRET + b"23"
    text = (
        "é %20 x "
        + base64.b64encode(b"abcde " + aligned_secret + b'" and then some').decode()
        + " y"
    )
    (span,) = scan(text.encode())
    assert (base64.b64decode(text[span.start : span.end]), span.layers) == (
        aligned_secret,
        ["base64"],
    )
    assert scan("é \uff54o\u200bken%3Dabcdefgh.%20x".encode()) == [
        ("assign", 2, 20, ["url", "unicode"])
    ]


def test_decoding_has_no_depth_limit():
    data = SECRET
    for _ in range(20):
        data = quote_plus(base64.b64encode(zlib.compress(data))).encode()
    assert [span.layers.count("zlib") for span in scan(data)] == [20]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_bytes(data, max_bytes):
        yield Decoded(
            "reversed",
            data[::-1],
            lambda start, end: (len(data) - end, len(data) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse_bytes)
    assert scan(b"x " + SECRET[::-1]) == [("assign", 2, 2 + len(SECRET), ["reversed"])]


@pytest.mark.parametrize(
    "compress", [gzip.compress, bz2.compress, lzma.compress, zstandard.compress]
)
def test_decompression_bomb_is_reported_as_unscanned(compress):
    bomb = base64.b64encode(compress(SECRET + b" " * 3_000_000))
    assert {span.kind for span in scan(bomb, max_decoded_bytes=100_000)} == {
        "assign",
        "unscanned",
    }


def test_detects_secret_after_many_large_compressed_streams():
    blob, nested = (
        gzip.compress(data)
        for data in (b" " * 90_000, gzip.compress(b" " * 90_000) * 99)
    )
    parts = [base64.b64encode(part) for part in (*[blob] * 60, nested, SECRET)]
    unscanned, secret = scan(b" ".join(parts), max_decoded_bytes=100_000)
    prefix_length = len(b" ".join(parts[:60]))
    assert (unscanned.kind, secret.kind) == ("unscanned", "assign")
    assert (
        prefix_length
        < unscanned.start
        < unscanned.end
        <= prefix_length + 1 + len(parts[60])
        < secret.start
    )


def test_decoded_spans_match_recursive_reference():
    def scan_recursively(data):
        yield from plain_spans(data.decode("latin-1"))
        for layer in unwrap(data, 10**6):
            if layer.data != data:
                yield from (
                    (kind, *layer.locate(start, end))
                    for kind, start, end in scan_recursively(layer.data)
                )

    for outer, inner in product(ENCODINGS, repeat=2):
        text = b"%41 " + ENCODINGS[outer](ENCODINGS[inner](SECRET)) + b" , " + SECRET
        assert {span[:3] for span in scan(text)} == set(scan_recursively(text)), (
            outer,
            inner,
        )


def test_detects_secret_in_truncated_stream():
    assert [
        span.kind
        for span in scan(base64.b64encode(gzip.compress(SECRET + b" " * 99)[:-8]))
    ] == ["assign"]


def test_secret_spans_query_matches_reference(spark, data_dir):
    spans_by_id = {
        row["doc_id"]: plain_spans(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    assert any(spans_by_id.values())
    for row in queries.secret_spans(spark, data_dir).collect():
        expected = spans_by_id.pop(row.doc_id)
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
    assert not spans_by_id
