"""Binary file builders for tests, implemented independently of the readers under test."""

import io
import struct
import tarfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq


def write_landing_file(landing_dir, relative_path, content):
    file = landing_dir / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return file


def build_parquet_file(**columns):
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def build_tar_file(members):
    """Build a tar archive from (name, data) pairs. A member whose data is None becomes a directory."""
    sink = io.BytesIO()
    with tarfile.open(fileobj=sink, mode="w") as archive:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.type, info.size = (
                (tarfile.DIRTYPE, 0) if data is None else (tarfile.REGTYPE, len(data))
            )
            archive.addfile(info, io.BytesIO(data or b""))
    return sink.getvalue()


def build_png_file(pixels, filters=(0,), depth=8):
    """Encode a (height, width, channels) array as a PNG, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    scanlines = pixels.reshape(height, -1).tolist()
    data = bytearray()
    for y, scanline in enumerate(scanlines):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        for x, value in enumerate(scanline):
            left = scanline[x - channels] if x >= channels else 0
            up = scanlines[y - 1][x] if y else 0
            upper_left = scanlines[y - 1][x - channels] if y and x >= channels else 0
            distances = [
                abs(left + up - upper_left - neighbor)
                for neighbor in (left, up, upper_left)
            ]
            paeth = (left, up, upper_left)[distances.index(min(distances))]
            data.append(
                (
                    value
                    - {1: left, 2: up, 3: (left + up) // 2, 4: paeth}.get(
                        filter_type, 0
                    )
                )
                % 256
            )
    compressed = zlib.compress(data)
    header = struct.pack(
        ">IIBBBBB", width, height, depth, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
        for tag, body in chunks
    )


def example(**features):
    """Serialize a tf.train.Example message from lists of bytes, floats or integers."""
    entries = b""
    for name, values in features.items():
        if values and isinstance(values[0], bytes):
            feature = _encode_field(
                1, b"".join(_encode_field(1, value) for value in values)
            )
        elif values and isinstance(values[0], int):
            feature = _encode_field(
                3,
                _encode_field(
                    1, b"".join(_encode_varint(value % 2**64) for value in values)
                ),
            )
        else:
            feature = _encode_field(
                2, _encode_field(1, struct.pack(f"<{len(values)}f", *values))
            )
        entries += _encode_field(
            1, _encode_field(1, name.encode()) + _encode_field(2, feature)
        )
    return _encode_field(1, entries)


def framed(payload):
    """Frame a payload as a single TFRecord, with a length prefix and masked CRCs."""
    length = struct.pack("<Q", len(payload))
    return (
        length
        + _encode_masked_crc(bitwise_crc32c(length))
        + payload
        + _encode_masked_crc(bitwise_crc32c(payload))
    )


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


def _encode_masked_crc(crc):
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def _encode_field(field_number, body):
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(body)) + body


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
