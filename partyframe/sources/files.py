"""List, select and read input files.

A files DataFrame has a ``path`` column and either ``content`` or, when produced by :func:`list_folder`, a ``location``
on any file system the cluster is configured for. Every reader accepts both forms and returns the same rows regardless
of file name or size.

A selector is either a folder with a trailing slash, which matches everything under it recursively, or a glob pattern
that must match the full path, where ``*`` matches any characters except a slash.

Spark's built-in file listing is unsuitable here because it skips empty files and names starting with ``_`` or ``.``.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    substr,
    substring_index,
    timestamp_add,
    when,
)

from partyframe.arrow import records_to_batches
from partyframe.operators.joins import concat
from partyframe.session import parallelism
from partyframe.sources.scans import select_with_location, scan, with_file_columns
from partyframe.sources.stores import URI, FileSystemCache, streamed_schemes
from partyframe.storage import filesystem
from partyframe.storage.sorted_store import read_sorted, write_sorted
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import materialize, create_working_folder

# Columns that hold or locate a file's bytes. Readers pass all other columns through.
SOURCE_COLUMNS = ("content", "location", "file_bytes", "piece", "pieces")
FILES_PER_LOAD = 100_000

_FILE_SCHEMA = "location string, file_bytes bigint, millis bigint"
_ENTRY_SCHEMA = "location string, is_folder boolean, file_bytes bigint, millis bigint"
# Repartition folders down to this depth so that different parties' files are listed in parallel.
_REPARTITIONED_LEVELS = 2


def is_listing(files: DataFrame) -> bool:
    """Return whether the DataFrame references files by location instead of holding their content."""
    return "location" in files.columns


def open_files(
    spark: SparkSession, landing_path: str, selectors: Sequence[str] = ()
) -> DataFrame:
    """Return the files in a landing folder, or in a table they have been ingested into."""
    table = StoredTable(spark, landing_path)
    if not table.versions():
        return list_folder(spark, landing_path, selectors)
    files = table.read().select("path", "modified_at", "content")
    return select_files(files, selectors) if selectors else files


def filter_by_suffix(files: DataFrame, *suffixes: str) -> DataFrame:
    """Keep files whose path ends with one of ``suffixes`` (case-sensitive). ``.csv`` does not match ``.csv.tmp``."""
    return files.filter(has_suffix(*suffixes))


def has_suffix(*suffixes: str) -> Column:
    """Return the predicate used by :func:`filter_by_suffix`."""
    return reduce(or_, map(col("path").endswith, suffixes))


def select_files(files: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Keep files that match at least one selector. Overlapping selectors do not produce duplicates."""
    return files.filter(_is_selected(col("path"), selectors))


def list_folder(
    spark: SparkSession, root: str, selectors: Sequence[str] = ()
) -> DataFrame:
    """List ``path``, ``modified_at``, ``location`` and ``file_bytes`` for the selected files, or all under ``root``.

    Paths are relative to ``root``. A selector may also be a full URI, e.g. in another bucket; files outside ``root``
    use their URI as the path. Only folders that a selector can match are listed, and no files are opened.
    """
    root = _folder_uri(spark, root)
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    qualified_selectors = [
        _qualify_selector(spark, root, selector) for selector in selectors
    ] or [root]
    folders = {
        selector.partition("*")[0].rpartition("/")[0] + "/"
        for selector in qualified_selectors
    }
    top_folders = [
        folder
        for folder in folders
        if not any(folder.startswith(other) for other in folders - {folder})
    ]

    streamable_folders = [
        folder
        for folder in top_folders
        if folder.partition(":")[0] in streamed_schemes(spark)
    ]
    listings = [
        _list_with_hadoop(spark, folder)
        for folder in top_folders
        if folder not in streamable_folders
    ]
    entries = concat(
        [*listings, _list_in_tasks(spark, streamable_folders)]
        if streamable_folders
        else listings
    )

    location = col("location")
    path = when(
        location.startswith(root), substr(location, lit(len(root) + 1))
    ).otherwise(location)
    mtime_utc = timestamp_add(
        "MILLISECOND", col("millis"), lit("1970-01-01").cast("timestamp_ntz")
    )
    files = entries.filter(_is_selected(location, qualified_selectors))
    return materialize(
        files.select(
            path.alias("path"), mtime_utc.alias("modified_at"), location, "file_bytes"
        ),
        "files",
    )


def list_sources(
    spark: SparkSession, sources: Sequence[str], suffixes: Sequence[str]
) -> DataFrame:
    """List files from file paths, glob patterns and folders. Folder contents are filtered by ``suffixes``.

    Each file is listed once, with its location as ``path``. Raises ``FileNotFoundError`` if no files match.
    """
    selectors = [
        filesystem.qualify(spark, source) + "/" * filesystem.is_folder(spark, source)
        for source in sources
    ]
    files = list_folder(
        spark, selectors[0].partition("*")[0].rpartition("/")[0] + "/", selectors
    )
    matches_pattern = _is_selected(
        col("path"), [selector for selector in selectors if not selector.endswith("/")]
    )
    files = files.withColumn("path", col("location")).filter(
        has_suffix(*suffixes) | matches_pattern
    )
    if files.isEmpty():
        raise FileNotFoundError(
            f"there are no {' or '.join(suffixes)} files in {', '.join(sources)}"
        )
    return files


def split_into_loads(
    files: DataFrame, files_per_load: int = FILES_PER_LOAD
) -> list[DataFrame]:
    """Split a listing, in path order, into materialized batches whose file names fit in driver memory."""
    files = materialize(files, "files")
    if (count := files.count()) <= files_per_load:
        return [files] if count else []
    staging_table = StoredTable(
        files.sparkSession, create_working_folder(files.sparkSession, "waiting")
    )
    write_sorted(files, ["path"], staging_table)
    ranked = read_sorted(staging_table)
    starts = range(1, count + 1, files_per_load)
    return [
        ranked.filter(col("place").between(start, start + files_per_load - 1)).drop(
            "place"
        )
        for start in starts
    ]


def read_folder(
    spark: SparkSession, root: str, selectors: Sequence[str] = ()
) -> DataFrame:
    """Read the files found by :func:`list_folder` as ``path``, ``modified_at`` and ``content``."""
    return with_content(list_folder(spark, root, selectors))


def with_content(files: DataFrame) -> DataFrame:
    """Replace each file's location with its ``content``, read on the executors. Spark limits each value to 2 GB."""
    if not is_streamable(files):
        is_empty = col("file_bytes") == 0
        loaded = with_file_columns(
            select_with_location(
                scan(files.filter(~is_empty), "binaryFile"), "content"
            ),
            files,
        )
        return loaded.unionByName(
            files.filter(is_empty).drop(*SOURCE_COLUMNS).withColumn("content", lit(b""))
        )

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache = FileSystemCache()
        for location in (
            location for batch in batches for location in batch.to_pylist()
        ):
            with fs_cache.open(location) as file:
                yield pa.array([file.read()])

    repartitioned = files.repartition(parallelism(files.sparkSession))
    return repartitioned.select(
        *files.drop(*SOURCE_COLUMNS).columns, read_content("location").alias("content")
    )


def is_streamable(files: DataFrame) -> bool:
    """Return whether Python workers can open all the listed files directly."""
    scheme = substring_index("location", ":", 1)
    return files.filter(~scheme.isin(streamed_schemes(files.sparkSession))).isEmpty()


def _list_with_hadoop(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder on the driver using the cluster's Hadoop configuration, staging each page as Parquet."""
    staging_path = create_working_folder(spark, "listing")
    for page in batched(filesystem.walk(spark, folder), FILES_PER_LOAD):
        columns = dict(zip(["location", "file_bytes", "millis"], zip(*page)))
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(
            staging_path, mode="append"
        )
    return spark.read.schema(_FILE_SCHEMA).parquet(
        filesystem.escape_wildcards(staging_path)
    )


def _list_in_tasks(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    entries = spark.createDataFrame(
        pa.table({"location": folders, "is_folder": [True] * len(folders)})
    )
    for _ in range(_REPARTITIONED_LEVELS):
        entries = entries.mapInArrow(
            partial(_expand_folders, False), _ENTRY_SCHEMA
        ).repartition(parallelism(spark))
    return (
        entries.mapInArrow(partial(_expand_folders, True), _ENTRY_SCHEMA)
        .filter(~col("is_folder"))
        .drop("is_folder")
    )


def _expand_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with the entries it contains."""
    fs_cache = FileSystemCache()
    entries = (entry for batch in batches for entry in batch.to_pylist())
    listings = (
        fs_cache.list(entry["location"], recursive) if entry["is_folder"] else [entry]
        for entry in entries
    )
    fields = {
        "location": pa.string(),
        "is_folder": pa.bool_(),
        "file_bytes": pa.int64(),
        "millis": pa.int64(),
    }
    return records_to_batches(
        (entry for listing in listings for entry in listing), pa.schema(fields)
    )


def _folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI with a trailing slash."""
    return filesystem.qualify(spark, folder).rstrip("/") + "/"


def _qualify_selector(spark: SparkSession, root: str, selector: str) -> str:
    if not URI.match(selector):
        return root + selector
    return (
        _folder_uri(spark, selector)
        if selector.endswith("/")
        else filesystem.qualify(spark, selector)
    )


def _is_selected(path: Column, selectors: Sequence[str]) -> Column:
    patterns = [
        "[^/]*".join(map(re.escape, selector.split("*")))
        + (".*" if selector.endswith("/") else "")
        for selector in selectors
    ]
    return path.rlike(rf"(?s)\A(?:{'|'.join(patterns)})\z")
