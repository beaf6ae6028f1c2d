"""Keyed state that successive batches read and update, stored in hash-bucketed Parquet directories.

A batch reads and rewrites only the buckets that contain its keys. The bucket count doubles as the state grows, so
buckets stay small and the cost of a batch of scattered keys does not depend on the total number of keys. Deleted rows
are absent from the files that later batches read. An append-only batch adds new parts to its buckets. As with a stored
table, a version becomes visible once its commit file is written, files are never overwritten, and only one writer is
supported at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from partyframe.arrow import to_struct_type
from partyframe.operators.joins import join_lookup
from partyframe.sources.local import empty_frame
from partyframe.storage import filesystem
from partyframe.storage.tables import VersionedFolder

BUCKET_ROWS = 1 << 15
_BUCKET_COLUMN = "state_bucket"


class _Part(NamedTuple):
    """The subset of a bucket's rows written by one version."""

    bucket: int
    folder: str
    size: int


class _Layout(NamedTuple):
    """The manifest of one version: the bucket count and each bucket's parts, from oldest to newest."""

    buckets: int
    parts: list[_Part]


class StateTransaction(NamedTuple):
    """The state ``rows`` for one batch's keys, and a ``replace`` callback that commits new rows for those keys.

    ``replace`` is a no-op if the batch's version is already committed.
    """

    rows: DataFrame
    replace: Callable[[DataFrame], None]


class KeyedState(VersionedFolder):
    """A versioned state store with a fixed schema and any number of rows per key."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, location)
        self.schema = to_struct_type(schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return all rows of the latest version."""
        return self._scan(self._layout(None).parts)

    def open(self, batch: DataFrame, version: int) -> StateTransaction:
        """Open a transaction on the keys in ``batch``, reading the state before ``version`` so retries see the same rows."""
        layout = self._layout(version)
        keys = batch.select(*self._typed(self.keys)).distinct()
        bucket_sizes = self._arrivals(batch, layout)
        affected_parts = [part for part in layout.parts if part.bucket in bucket_sizes]
        rows = join_lookup(self._scan(affected_parts), keys, self.keys, "left_semi")
        return StateTransaction(
            rows,
            partial(
                self._commit,
                version,
                layout,
                affected_parts,
                sum(bucket_sizes.values()),
                keys,
            ),
        )

    def add(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` to the existing rows for their keys, unless ``version`` is already committed.

        Going from newest to oldest, a part is compacted with the new rows only if it is less than twice the size
        accumulated for its bucket. This keeps part counts and write amplification low, however many batches arrive.
        """
        layout = self._layout(version)
        parts_to_compact = []
        bucket_sizes = self._arrivals(rows, layout)
        num_added = sum(bucket_sizes.values())
        for part in reversed(layout.parts):
            if part.size < 2 * bucket_sizes.get(part.bucket, 0):
                bucket_sizes[part.bucket] += part.size
                parts_to_compact.append(part)
        self._commit(version, layout, parts_to_compact, num_added, None, rows)

    def _arrivals(self, batch: DataFrame, layout: _Layout) -> dict[int, int]:
        return dict(
            batch.select(*self._typed(self.keys))
            .groupBy(self._bucket(layout.buckets))
            .count()
            .collect()
        )

    def _commit(
        self,
        version: int,
        layout: _Layout,
        parts_to_rewrite: list[_Part],
        num_added: int,
        keys: DataFrame | None,
        rows: DataFrame,
    ) -> None:
        """Commit ``rows`` together with the rows in ``parts_to_rewrite`` that do not match ``keys``."""
        versions = self.versions()
        if version in versions:
            return
        if version < max(versions, default=0):
            raise ValueError(
                f"cannot write version {version} of {self.location} after a later one"
            )
        buckets = layout.buckets
        estimated_rows = num_added + sum(part.size for part in layout.parts)
        while estimated_rows > buckets * BUCKET_ROWS:
            buckets = 2 * buckets
            parts_to_rewrite = layout.parts

        retained_df = self._scan(parts_to_rewrite)
        if keys is not None:
            retained_df = join_lookup(retained_df, keys, self.keys, "left_anti")
        bucketed_df = retained_df.union(
            rows.select(*self._typed(self.schema.names))
        ).withColumn(_BUCKET_COLUMN, self._bucket(buckets))
        folder = f"version-{version:010d}-{uuid.uuid4().hex[:8]}"
        bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(filesystem.join(self.location, folder))

        counts_df = (
            self.spark.read.schema(bucketed_df.schema)
            .parquet(self._path(folder))
            .groupBy(_BUCKET_COLUMN)
            .count()
        )
        parts = sorted(set(layout.parts) - set(parts_to_rewrite)) + [
            _Part(row[0], folder, row[1]) for row in counts_df.collect()
        ]
        filesystem.create_text(
            self.spark,
            self._commit_path(version),
            json.dumps({"buckets": buckets, "homes": parts}),
        )

    def _layout(self, before: int | None) -> _Layout:
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            return _Layout(1, [])
        commit = json.loads(
            filesystem.read_text(self.spark, self._commit_path(versions[-1]))
        )
        return _Layout(commit["buckets"], [_Part(*entry) for entry in commit["homes"]])

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [
            self._path(part.folder, f"{_BUCKET_COLUMN}={part.bucket}") for part in parts
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, self.schema)
        )

    def _path(self, *names: str) -> str:
        return filesystem.escape_wildcards(filesystem.join(self.location, *names))

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(buckets))

    def _typed(self, names: Sequence[str]) -> list[Column]:
        return [col(name).cast(self.schema[name].dataType) for name in names]
