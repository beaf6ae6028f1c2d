"""Share read-only values of any size with every task.

Small values are broadcast. Large values are written to the shared directory, and tasks read them through Arrow's file
systems. Either way, each Python worker loads a value once and reuses the same object across its tasks and functions.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from partyframe.sources.stores import FileSystemCache
from partyframe.storage import filesystem
from partyframe.storage.workspace import create_working_folder

MAX_BROADCAST_BYTES = 64 << 20
ROW_GROUP_BYTES = 8 << 20
_MAX_CACHED_ROW_GROUPS = 16


def share(
    spark: SparkSession, value: Any, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[], Any]:
    """Return a function that loads ``value`` in a task, from a broadcast or, above ``max_bytes``, from a file."""
    pickled, location = cloudpickle.dumps(value), None
    if len(pickled) > max_bytes:
        location = filesystem.qualify(
            spark, filesystem.join(create_working_folder(spark, "shared"), "value")
        )
        filesystem.create_file(spark, location, pickled)
    # Workers reuse a broadcast value across tasks, so this dict also serves as a per-worker cache.
    broadcast = spark.sparkContext.broadcast({} if location else {"pickled": pickled})

    def load() -> Any:
        cache = broadcast.value
        if "value" not in cache:
            with (
                FileSystemCache().open(location)
                if location
                else pa.BufferReader(cache["pickled"])
            ) as file:
                cache["value"] = cloudpickle.loads(file.read_buffer())
        return cache["value"]

    return load


def share_table(
    rows: DataFrame, key: str, convert: Callable[[dict[str, Any]], Any]
) -> Mapping:
    """Return a mapping from each row's unique, non-null ``key`` to ``convert(row)``, ordered by key.

    The table is written and read by tasks, so it does not need to fit in memory: a lookup reads one row group.
    """
    spark = rows.sparkSession
    folder = filesystem.qualify(
        spark, filesystem.join(create_working_folder(spark, "shared"), "rows")
    )
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    rows.select(key, *rows.drop(key).columns).orderBy(key).write.options(
        **write_options
    ).parquet(folder)
    file_names = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.endswith(".parquet")
    ]
    sorted_names = sorted(file_names, key=lambda name: (len(name), name))
    return _TableMapping(
        [filesystem.join(folder, name) for name in sorted_names], key, convert
    )


class _TableMapping(Mapping):
    def __init__(
        self, locations: list[str], key: str, convert: Callable[[dict[str, Any]], Any]
    ) -> None:
        self._locations = locations
        self._key = key
        self._convert = convert

    def __reduce__(self) -> tuple:
        return type(self), (self._locations, self._key, self._convert)

    def __len__(self) -> int:
        return sum(group.num_rows for group in self._groups.values())

    def __iter__(self) -> Iterator:
        return (
            key
            for group_id in self._groups
            for key in self._read(*group_id, [self._key])[0].to_pylist()
        )

    def __getitem__(self, key: Any) -> Any:
        for group_id, (min_key, max_key) in self._ranges.items():
            if (
                min_key is None
                or not isinstance(key, type(min_key))
                or min_key <= key <= max_key
            ):
                rows, index_by_key = self._held(*group_id)
                if key in index_by_key:
                    return self._convert(
                        rows.slice(index_by_key[key], 1).to_pylist()[0]
                    )
        raise KeyError(key)

    @cached_property
    def _stores(self) -> FileSystemCache:
        return FileSystemCache()

    @cached_property
    def _groups(self) -> dict[tuple[str, int], pq.RowGroupMetaData]:
        row_groups = {}
        for location in self._locations:
            with self._stores.open(location) as file:
                footer = pq.read_metadata(file)
            row_groups |= {
                (location, number): footer.row_group(number)
                for number in range(footer.num_row_groups)
            }
        return row_groups

    @cached_property
    def _ranges(self) -> dict[tuple[str, int], tuple]:
        key_stats = {
            group_id: group.column(0).statistics
            for group_id, group in self._groups.items()
        }
        return {
            group_id: (
                (stats.min, stats.max) if stats and stats.has_min_max else (None, None)
            )
            for group_id, stats in key_stats.items()
        }

    @cached_property
    def _held(self) -> Callable[[str, int], tuple[pa.Table, dict]]:
        @lru_cache(_MAX_CACHED_ROW_GROUPS)
        def load_indexed_row_group(location: str, number: int) -> tuple[pa.Table, dict]:
            rows = self._read(location, number)
            return rows, {key: index for index, key in enumerate(rows[0].to_pylist())}

        return load_indexed_row_group

    def _read(
        self, location: str, number: int, columns: list[str] | None = None
    ) -> pa.Table:
        with self._stores.open(location) as file:
            return pq.ParquetFile(file).read_row_group(
                number, columns, use_threads=False
            )
