"""Decoders that remove one layer of encoding and map decoded bytes back to their source offsets."""

import binascii
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

PERCENT_ESCAPE = rb"%[0-9A-Fa-f]{2}"
# Matches backslash escapes, HTML character references, and the UTF-8 bytes of full-width ASCII, no-break spaces and
# invisible characters. Stripping NUL bytes recovers ASCII text from UTF-16 and UTF-32.
UNICODE_ESCAPE = (
    rb"""\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2}|[\\/"'nrt])"""
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xc2[\xa0\xad]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\x00+"
)
# The shortest secret is 14 bytes, or 19 base64 characters.
BASE64_RUN = rb"[A-Za-z0-9+/_-]{19,}"

_PERCENT = re.compile(PERCENT_ESCAPE)
_FORM = re.compile(PERCENT_ESCAPE + rb"|\+")
_UNICODE = re.compile(UNICODE_ESCAPE)
_BASE64 = re.compile(
    BASE64_RUN + rb"(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*"
)
_LINE_END = re.compile(rb"\r?\n")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_FULL_WIDTH_OFFSET = 0xFEE0
# Magic bytes of each compression format.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESS_CHUNK_BYTES = 256


class Decoded(NamedTuple):
    """Decoded bytes, with a ``locate`` function that maps a decoded span to its span in the source bytes."""

    encoding: str
    data: bytes
    locate: Callable[[int, int], Span]
    is_cut: bool = False


def unwrap(data: bytes, max_bytes: int) -> Iterator[Decoded]:
    """Yield every single-layer decoding of ``data``. Decompression stops once its output exceeds ``max_bytes``."""
    if _PERCENT.search(data):
        yield Decoded("url", *_substitute(data, _PERCENT, _unquote))
        if b"+" in data:
            yield Decoded("url", *_substitute(data, _FORM, _unquote))
    if _UNICODE.search(data):
        yield Decoded("unicode", *_substitute(data, _UNICODE, _unescape))
    for match in _BASE64.finditer(data):
        # The match may start with unrelated characters, so try all four base64 alignments.
        yield from (_from_base64(match, alignment) for alignment in range(4))
    yield from (_decompress(data, magic, max_bytes) for magic in _MAGIC.finditer(data))


def _unquote(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.unhexlify(escape[1:])


def _unescape(escape: bytes) -> bytes:
    text = escape.decode()
    if text[0] == "&":
        return html.unescape(text).encode()
    if text[0] != "\\":
        return (
            bytes([ord(text) - _FULL_WIDTH_OFFSET])
            if text > "\uff00"
            else b" " if text == "\xa0" else b""
        )
    if text[1] == "x":
        return binascii.unhexlify(text[2:])
    if text[1] in "uU":
        return chr(min(int(text[2:].strip("{}"), 16), 0x10FFFF)).encode(
            errors="replace"
        )
    return {"n": "\n", "r": "\r", "t": "\t"}.get(text[1], text[1]).encode()


def _substitute(
    data: bytes, pattern: re.Pattern, replace: Callable[[bytes], bytes]
) -> tuple[bytes, Callable[[int, int], Span]]:
    decoded, cursor = bytearray(), 0
    edits = [(0, 0, 0, 0)]
    for match in pattern.finditer(data):
        decoded += data[cursor : match.start()]
        start, cursor = len(decoded), match.end()
        decoded += replace(match[0])
        edits.append((start, len(decoded), *match.span()))

    def get_source_span(position: int) -> Span:
        _, end, src_start, src_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        return (
            (src_start, src_end)
            if position < end
            else (src_end + position - end, src_end + position - end + 1)
        )

    return bytes(decoded + data[cursor:]), lambda start, end: (
        get_source_span(start)[0],
        get_source_span(end - 1)[1],
    )


def _from_base64(match: re.Match, alignment: int) -> Decoded:
    joined, locate_joined = _substitute(match[0], _LINE_END, lambda _: b"")
    digits = joined[alignment:].translate(_URL_SAFE)
    offset = match.start()

    def locate(start: int, end: int) -> Span:
        src_start, src_end = locate_joined(
            alignment + start * 4 // 3, alignment + (end * 4 + 2) // 3
        )
        return offset + src_start, offset + src_end

    return Decoded(
        "base64",
        binascii.a2b_base64((digits[:-1] if len(digits) % 4 == 1 else digits) + b"=="),
        locate,
    )


def _decompress(data: bytes, magic: re.Match, max_bytes: int) -> Decoded:
    """Decompress a stream, keeping partial output if it is corrupt. Every decoded span maps to the whole stream."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lzma.LZMADecompressor,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[magic.lastgroup]()
    # Zstandard accepts no output limit, but each small input chunk can expand to at most 8 MB.
    limit_args = () if magic.lastgroup == "zstd" else (max_bytes + 1,)
    decoded, start, end = bytearray(), magic.start(), magic.start()
    while end < len(data) and len(decoded) <= max_bytes and not decompressor.eof:
        chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
        try:
            decoded += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    return Decoded(
        magic.lastgroup,
        bytes(decoded),
        lambda *_: (start, end),
        len(decoded) > max_bytes,
    )
