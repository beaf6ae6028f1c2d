"""Decode PNG images into rows of pixel data. Spark's image source only reads from paths and reorders the channels."""

import struct
import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from partyframe.sources.decoding import decode_files, make_record_decoder

IMAGE_SCHEMA = "width int, height int, channels int, pixels binary, pixel_sum bigint"
UNSUPPORTED = "unsupported"

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channel count by PNG colour type: grayscale, RGB, grayscale with alpha, and RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_MAX_CELL_BYTES = 2**31 - 1


def parse_images(files: DataFrame) -> DataFrame:
    """Decode each file into one row. ``pixels`` holds the raw samples row by row from the top, in R, G, B, A order.

    A corrupt file produces an ``error`` instead. Only 8-bit images without a palette or interlacing are supported;
    other images produce an error that starts with ``UNSUPPORTED``.
    """
    return decode_files(files, make_record_decoder(read_image), IMAGE_SCHEMA)


def read_image(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    """Yield a single record containing the decoded image or an error."""
    try:
        pixels = _read_png(file.read())
    except NotImplementedError as exc:
        yield {"error": f"{UNSUPPORTED} PNG: {exc}"}
    except (ValueError, struct.error, zlib.error) as exc:
        yield {"error": f"unreadable PNG: {exc}"}
    else:
        shape = dict(zip(("height", "width", "channels"), pixels.shape))
        yield {
            **shape,
            "pixels": pixels.tobytes(),
            "pixel_sum": int(pixels.sum(dtype=np.int64)),
        }


def _read_png(content: bytes) -> np.ndarray:
    chunks = list(_iter_chunks(content))
    if chunks[0][0] != b"IHDR":
        raise ValueError("no header")
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    if bit_depth != 8 or colour_type not in _CHANNELS or any(methods):
        raise NotImplementedError(
            "it has a palette, interlacing or another depth than 8 bits"
        )
    channels = _CHANNELS[colour_type]
    size = height * (1 + width * channels)
    if not width or not height:
        raise ValueError("no pixels")
    if size > _MAX_CELL_BYTES:
        raise NotImplementedError("it has more than 2 GB of pixels")

    decompressor = zlib.decompressobj()
    data = decompressor.decompress(
        b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT"), size + 1
    )
    if len(data) != size or not decompressor.eof:
        raise ValueError("pixel data of the wrong length")
    return _unfilter(np.frombuffer(data, np.uint8).reshape(height, -1), channels)


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("no signature")
    offset, chunk_type = len(_SIGNATURE), None
    while chunk_type != b"IEND":
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        if end + 4 > len(content):
            raise ValueError("cut short")
        if zlib.crc32(content[offset + 4 : end]) != int.from_bytes(
            content[end : end + 4]
        ):
            raise ValueError("wrong checksum")
        chunk_type = content[offset + 4 : offset + 8]
        yield chunk_type, content[offset + 8 : end]
        offset = end + 4


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the PNG filter specified by the first byte of each scanline."""
    filter_types = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(len(scanlines), -1, channels).copy()
    if filter_types.max() > _PAETH:
        raise ValueError("unknown filter")
    if filter_types.max() >= _AVERAGE:
        return _unfilter_by_diagonals(filter_types, pixels)
    prev_scanline = np.zeros_like(pixels[0])
    for filter_type, scanline in zip(filter_types.tolist(), pixels):
        if filter_type == _SUB:
            np.cumsum(scanline, axis=0, dtype=np.uint8, out=scanline)
        elif filter_type == _UP:
            scanline += prev_scanline
        prev_scanline = scanline
    return pixels


def _unfilter_by_diagonals(
    filter_types: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Reconstruct one anti-diagonal at a time, since each pixel depends only on those above it and to its left."""
    height, width, channels = residuals.shape
    padded = np.zeros((channels, height + 1, width + 1), np.uint8)
    padded[:, 1:, 1:] = residuals.transpose(2, 0, 1)
    flat = padded.reshape(channels, -1)
    non_paeth_masks = {
        filter_type: filter_types == filter_type
        for filter_type in set(filter_types.tolist()) - {_PAETH}
    }
    # The previous two diagonals, indexed by row. Positions outside the image stay zero.
    prev, prev2 = np.zeros((2, channels, height + 1), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        left = prev[:, top + 1 : bottom + 1]
        up = prev[:, top:bottom]
        upper_left = prev2[:, top:bottom]
        up_delta = up - upper_left
        left_delta = left - upper_left
        dist_left = np.abs(up_delta)
        dist_up = np.abs(left_delta)
        nearest_delta = up_delta + (left_delta - up_delta) * (dist_left <= dist_up)
        predicted = upper_left + nearest_delta * (
            np.minimum(dist_left, dist_up) <= np.abs(up_delta + left_delta)
        )
        for filter_type, row_mask in non_paeth_masks.items():
            filter_prediction = (
                (left + up) >> 1
                if filter_type == _AVERAGE
                else (0, left, up)[filter_type]
            )
            np.copyto(predicted, filter_prediction, where=row_mask[top:bottom])
        samples = flat[
            :,
            (top + 1) * width
            + diagonal
            + 2 : (bottom + 1) * width
            + diagonal
            + 2 : width,
        ]
        samples[:] = prev2[:, top + 1 : bottom + 1] = (predicted + samples) & 0xFF
        prev, prev2 = prev2, prev
    return padded[:, 1:, 1:].transpose(1, 2, 0)
