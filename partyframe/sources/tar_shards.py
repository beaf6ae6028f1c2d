"""Read tar shards in which members named ``KEY.EXTENSION`` are grouped by key into samples."""

import re
import tarfile
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from functools import partial
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    map_entries,
    octet_length,
    sha2,
    sort_array,
)

from partyframe.arrow import records_to_batches
from partyframe.sources.decoding import READ_BYTES, SourceFile, decode_files

# Split a member name at the first dot after its last slash.
_MEMBER_NAME = re.compile(r"(?P<key>(?:.*/)?[^./]*)\.(?P<extension>[^/]*)", re.DOTALL)


def parse_tar_shards(files: DataFrame) -> DataFrame:
    """Return one row per shard and ``sample_key``, with a ``members`` map from extension to bytes.

    Samples never span shards, so no shuffle is needed. Only regular files with an extension are included, and duplicate
    names keep the last occurrence. Reading stops at a shard's first corrupt member, which produces an ``error`` row.
    """
    return decode_files(
        files, _decode_shard, "sample_key string, members map<string, binary>"
    )


def describe_samples(samples: DataFrame) -> DataFrame:
    """Replace ``members`` with sorted ``extensions`` and the ``num_bytes`` and ``sha256`` of the concatenated bytes."""
    members = sort_array(map_entries("members"))
    content = aggregate(
        members, lit(b""), lambda acc, member: concat(acc, member["value"])
    )
    return samples.withColumns(
        {
            "extensions": array_join(members["key"], ","),
            "num_bytes": octet_length(content).cast("bigint"),
            "sha256": sha2(content, 256),
        }
    ).drop("members")


def read_samples(
    file: pa.NativeFile, extensions: Container[str] | None = None
) -> Iterator[dict[str, Any]]:
    """Yield the records of one shard, optionally restricted to members with the given extensions.

    Headers are read first, then members are loaded one sample at a time, so the shard does not need to fit in memory.
    """
    samples = defaultdict(dict)
    try:
        for name, opener in _iter_regular_members(file):
            match = _MEMBER_NAME.fullmatch(name)
            if match and (extensions is None or match["extension"] in extensions):
                samples[match["key"]][match["extension"]] = opener
    except (tarfile.TarError, ValueError, OverflowError) as exc:
        yield {"error": f"damaged tar: {exc}"}
    for key, members in samples.items():
        yield {
            "sample_key": key,
            "members": {
                extension: opener().read() for extension, opener in members.items()
            },
        }


def _decode_shard(source: SourceFile, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for sample in read_samples(source.file):
        buffer.append(sample)
        buffered_bytes += sum(map(len, sample.get("members", {}).values()))
        if buffered_bytes >= READ_BYTES:
            yield from records_to_batches(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield from records_to_batches(buffer, schema)


def _iter_regular_members(
    file: pa.NativeFile,
) -> Iterator[tuple[str, Callable[[], IO[bytes]]]]:
    file_size = file.size()
    if not file_size:
        return
    shard = tarfile.open(fileobj=file, mode="r:", encoding="utf-8", errors="replace")
    for member in shard:
        if not 0 <= member.size <= file_size - member.offset_data:
            raise tarfile.ReadError(f"{member.name} is cut short")
        if member.isreg():
            yield member.name, partial(shard.extractfile, member)
        if shard.offset > file_size:
            raise tarfile.ReadError("unexpected end of data")
    # tarfile treats a corrupt header as the end of the archive, but a real end-of-archive marker is all zeros.
    if any(file.read_at(tarfile.BLOCKSIZE, shard.offset)):
        raise tarfile.ReadError(f"bad header at byte {shard.offset}")
