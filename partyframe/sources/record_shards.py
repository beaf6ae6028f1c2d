"""Uncompressed TFRecord shards of ``Example`` messages, read against a declared schema. Needs ``protobuf``."""

import struct
from collections.abc import Iterator, Mapping
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, transform
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from partyframe.arrow import to_struct_type
from partyframe.sources.crc32c import crc32c
from partyframe.sources.decoding import READ_BYTES, decode_files, make_record_decoder

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message_factory,
        text_format,
    )
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pool = None

SAMPLE_SCHEMA = "sample_no bigint, party_id string, features array<float>"

# The layout of the Example message: a map from names to lists of byte strings, floats or integers.
_EXAMPLE_DESCRIPTOR = """
name: "partyframe/example.proto" package: "partyframe" syntax: "proto3"
message_type { name: "Bytes"  field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "Floats" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Longs"  field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "binary" number: 1 type: TYPE_MESSAGE type_name: "Bytes"  oneof_index: 0 }
  field { name: "float"  number: 2 type: TYPE_MESSAGE type_name: "Floats" oneof_index: 0 }
  field { name: "bigint" number: 3 type: TYPE_MESSAGE type_name: "Longs"  oneof_index: 0 }
}
message_type {
  name: "Features"
  field { name: "feature" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: "FeatureEntry" }
  nested_type {
    name: "FeatureEntry" options { map_entry: true }
    field { name: "key"   number: 1 type: TYPE_STRING }
    field { name: "value" number: 2 type: TYPE_MESSAGE type_name: "Feature" }
  }
}
message_type { name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: "Features" } }
"""

# A record is its length, the length's checksum, its bytes, and their checksum. Checksums are masked CRC-32C.
_HEADER_BYTES, _CHECKSUM_BYTES = 12, 4
_CHECKSUM_MASK = 0xA282EAD8


def parse_record_shards(
    files: DataFrame, schema: StructType | str = SAMPLE_SCHEMA
) -> DataFrame:
    """One row per record, with ``record_no``, its place in its shard from 0.

    A list column takes all values of the feature of its name and any other column the first; text is UTF-8. A feature
    that is absent, empty or of another kind is null. A shard is read up to the first record that is cut short, fails a
    checksum or cannot be parsed, which gives a row with an ``error``.
    """
    if descriptor_pool is None:
        raise ImportError("reading TFRecord shards needs the protobuf package")
    schema = to_struct_type(schema)
    wanted = {field.name: _get_feature_spec(field.dataType) for field in schema}
    columns = [
        f"`{name}` {f'array<{kind}>' if is_list else kind}"
        for name, (kind, is_list) in wanted.items()
    ]
    decoder = make_record_decoder(partial(read_examples, wanted))
    rows = decode_files(files, decoder, ", ".join(["record_no bigint", *columns]))

    converted = {}
    for field in schema:
        value = col(f"`{field.name}`").cast(field.dataType)
        if field.dataType == ArrayType(StringType()):
            value = transform(value, make_valid_utf8)
        converted[field.name] = (
            make_valid_utf8(value) if field.dataType == StringType() else value
        )
    return rows.withColumns(converted)


def _get_feature_spec(declared: DataType) -> tuple[str, bool]:
    """Which of an Example's three kinds of list feeds a column, and whether the column takes all of its values."""
    is_list = isinstance(declared, ArrayType)
    element = declared.elementType if is_list else declared
    if isinstance(element, IntegralType):
        return "bigint", is_list
    return "float" if isinstance(element, FractionalType) else "binary", is_list


def read_examples(
    wanted: Mapping[str, tuple[str, bool]], file: pa.NativeFile
) -> Iterator[dict[str, Any]]:
    """The rows of one shard. ``wanted`` gives each feature's kind of list, and whether all its values are taken."""
    example_type = _build_example_class()
    record_no = 0
    try:
        for payload in _iter_payloads(file):
            features = example_type.FromString(payload).features.feature
            row = {"record_no": record_no}
            for name, (kind, is_list) in wanted.items():
                if values := getattr(features[name], kind).value:
                    row[name] = values[:] if is_list else values[0]
            yield row
            record_no += 1
    except (ValueError, DecodeError) as problem:
        yield {"record_no": record_no, "error": f"record {record_no}: {problem}"}


def _build_example_class() -> type:
    pool = descriptor_pool.Default()
    try:
        pool.FindFileByName("partyframe/example.proto")
    except KeyError:
        pool.Add(
            text_format.Parse(_EXAMPLE_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())
        )
    return message_factory.GetMessageClass(
        pool.FindMessageTypeByName("partyframe.Example")
    )


def _iter_payloads(file: pa.NativeFile) -> Iterator[bytes]:
    remaining = file.size()
    checksum_of_length = cache(_masked_crc32c)
    stream = pa.BufferedInputStream(file, min(READ_BYTES, remaining + 1))
    while remaining:
        header = stream.read(_HEADER_BYTES)
        if len(header) < _HEADER_BYTES:
            raise ValueError("cut short")
        length, length_checksum = struct.unpack("<QI", header)
        if checksum_of_length(header[:8]) != length_checksum:
            raise ValueError("wrong length checksum")
        remaining -= _HEADER_BYTES + length + _CHECKSUM_BYTES
        if remaining < 0:
            raise ValueError("cut short")
        payload = stream.read(length)
        if _masked_crc32c(payload) != int.from_bytes(
            stream.read(_CHECKSUM_BYTES), "little"
        ):
            raise ValueError("wrong data checksum")
        yield payload


def _masked_crc32c(data: bytes) -> int:
    crc = crc32c(data)
    return (((crc >> 15) | (crc << 17)) + _CHECKSUM_MASK) & 0xFFFFFFFF
