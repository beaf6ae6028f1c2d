"""Versioned Parquet tables with atomic writes.

Every write goes to a new folder and becomes visible once a small commit file references it::

    scores/table_commit=0000000000-3f9c2a1b/part-*.parquet
    scores/_commits/0000000000.json

Nothing is overwritten or deleted, so a job that fails mid-write leaves the previous version readable. Concurrent
writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from partyframe.errors import SchemaMismatchError, TableNotFoundError
from partyframe.functions.names import quote_names
from partyframe.operators.joins import filter_by_keys
from partyframe.operators.ordering import first_per_key
from partyframe.sources.local import empty_frame
from partyframe.storage import filesystem

# An upsert writes only the changed rows. Once this many folders are active, the next upsert compacts them into one.
MAX_UPSERT_FOLDERS = 16
# Appends use tiered compaction: this many folders of one level are merged into one folder of the next. Each row is
# rewritten only a few times, and the folder count stays low regardless of the number of loads.
MERGED_APPENDS = 16
COMMIT_COLUMN = "table_commit"


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. Its own folder is listed last; ``merges`` maps folders to compaction levels."""

    schema: dict
    folders: list[str]
    keys: list[str]
    merges: dict[str, int] = field(default_factory=dict)


class VersionedFolder:
    """A folder whose versions are tracked by commit files."""

    def __init__(self, spark: SparkSession, location: str, *names: str) -> None:
        self.spark = spark
        self.location = filesystem.join(location, *names)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        file_names = filesystem.list_names(
            self.spark, filesystem.join(self.location, "_commits")
        )
        return sorted(
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )

    def _commit_path(self, version: int) -> str:
        return filesystem.join(self.location, "_commits", f"{version:010d}.json")


class StoredTable(VersionedFolder):
    """A versioned Parquet table.

    A write uses the next ``version`` unless the caller passes one, such as a load number or micro-batch ID. Writing
    an already committed version is a no-op, so retries are idempotent. An empty append or upsert to an existing table
    creates no version unless the caller passes one. Each write returns the written rows, read back from storage.
    New rows must match the table schema. With ``may_widen`` they can add columns, which are null for existing rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, *names: str, may_widen: bool = False
    ) -> None:
        super().__init__(spark, location, *names)
        self._may_widen = may_widen

    def read(
        self,
        before: int | None = None,
        or_empty: StructType | str | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the last snapshot before version ``before``.

        If there is none, return an empty DataFrame with the schema ``or_empty``, or raise if no schema is given.
        ``matching`` is a DataFrame of key columns; the table is filtered to those keys before any shuffle.
        """
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            if or_empty is None:
                raise TableNotFoundError(f"no table has been stored at {self.location}")
            return empty_frame(self.spark, or_empty)
        commit = self._load(versions[-1])
        df = self._scan(commit, commit.folders)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if commit.keys and len(commit.folders) > 1:
            df = first_per_key(df, commit.keys, [desc(COMMIT_COLUMN)])
        return df.select(*quote_names(StructType.fromJson(commit.schema).names))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table contents with ``df``."""
        return self._write(df, version, keep=False, partition_by=partition_by)

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to the table. Compacted folders are sorted by ``order`` to enable data skipping."""
        return self._write(
            df, version, keep=True, partition_by=partition_by, order=order
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key. Key matching is null-safe."""
        return self._write(df, version, keep=True, keys=keys, order=keys)

    def folders(self) -> list[str]:
        """Return the current version's data folders. All others belong to old versions or uncommitted writes."""
        active_folders = [
            folder
            for version in self.versions()[-1:]
            for folder in self._load(version).folders
        ]
        return [filesystem.join(self.location, folder) for folder in active_folders]

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        keep: bool,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        versions = self.versions()
        latest_version = max(versions, default=-1)
        skip_if_empty = keep and versions and version is None
        version = latest_version + 1 if version is None else version
        if version in versions:
            commit = self._load(version)
            return self._scan(commit, commit.folders[-1:]).select(
                *quote_names(df.columns)
            )
        if version < latest_version:
            raise ValueError(
                f"cannot write version {version} of {self.location} after version {latest_version}"
            )

        pending_commit = _Commit(df.schema.jsonValue(), [], [*keys])
        base_commit = (
            self._commit_to_extend(latest_version, df.schema)
            if keep and versions
            else pending_commit
        )
        folder = self._write_folder(df, version, partition_by)
        written_df = self._scan(pending_commit, [folder]).select(
            *quote_names(df.columns)
        )
        if not (skip_if_empty and written_df.isEmpty()):
            levels = self._compact(base_commit, latest_version, partition_by, order)
            commit = _Commit(
                pending_commit.schema, [*levels, folder], pending_commit.keys, levels
            )
            filesystem.create_text(
                self.spark, self._commit_path(version), json.dumps(asdict(commit))
            )
        return written_df

    def _write_folder(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{COMMIT_COLUMN}={version:010d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(
            filesystem.join(self.location, folder)
        )
        return folder

    def _compact(
        self,
        commit: _Commit,
        version: int,
        partition_by: Sequence[str],
        order: Sequence[str],
    ) -> dict:
        """Compact a version's folders if needed, and return the resulting folders mapped to their compaction levels."""
        levels = {folder: commit.merges.get(folder, 0) for folder in commit.folders}
        candidates = commit.folders if commit.keys else commit.folders[-MERGED_APPENDS:]
        if commit.keys and len(candidates) >= MAX_UPSERT_FOLDERS:
            df = self.read()
        elif (
            not commit.keys
            and len(candidates) == MERGED_APPENDS
            and levels[candidates[0]] == levels[candidates[-1]]
        ):
            df = self._scan(commit, candidates).drop(COMMIT_COLUMN)
        else:
            return levels
        repartitioned_df = (
            df.orderBy(*partition_by, *order)
            if order
            else df.hint("rebalance", *partition_by)
        )
        compacted = {
            self._write_folder(repartitioned_df, version, partition_by): levels[
                candidates[0]
            ]
            + 1
        }
        levels = {
            folder: level
            for folder, level in levels.items()
            if folder not in candidates
        } | compacted
        return self._compact(
            _Commit(commit.schema, [*levels], commit.keys, levels),
            version,
            partition_by,
            order,
        )

    def _commit_to_extend(self, version: int, schema: StructType) -> _Commit:
        commit = self._load(version)
        existing = StructType.fromJson(commit.schema)
        old_columns, new_columns = (
            {column.simpleString() for column in struct}
            for struct in (existing, schema)
        )
        if not (
            old_columns <= new_columns
            if self._may_widen
            else old_columns == new_columns
        ):
            raise SchemaMismatchError(
                f"{self.location} holds {existing.simpleString()}, not {schema.simpleString()}"
            )
        return commit

    def _scan(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(COMMIT_COLUMN, "string")
        paths = [
            filesystem.escape_wildcards(filesystem.join(self.location, folder))
            for folder in folders
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _load(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_path(version)))
        )


@contextmanager
def side_by_side(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits writes to a thread pool. On exit, wait for all of them and raise if any failed."""
    futures = []

    def submit(write_fn: Callable[..., DataFrame], *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(write_fn), *args))
        return futures[-1]

    with ThreadPoolExecutor(threads) as pool:
        yield submit
    for future in futures:
        future.result()


def replace_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Replace the named tables under ``output`` concurrently, so that straggler tasks do not leave the cluster idle."""
    spark = next(iter(tables.values())).sparkSession
    with side_by_side(spark, len(tables)) as submit:
        futures = {
            name: submit(StoredTable(spark, output, name).replace, df)
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of a table written by a job."""
    return StoredTable(spark, table).read()
