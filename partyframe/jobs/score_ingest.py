"""Ingest CSV, JSON Lines and Parquet score files into one validated table.

Each load writes its valid records, quarantined records and file manifest in one atomic commit. An interrupted job
therefore never leaves a file partially loaded, and the next run picks up the remaining files.

A Parquet file found to be corrupt partway through is marked as withdrawn, and its records are filtered out on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from partyframe.operators.joins import join_lookup
from partyframe.operators.ordering import first_per_key
from partyframe.sources.deliveries import (
    RECORD_SUFFIXES,
    parse_deliveries,
    exclude_loaded_files,
)
from partyframe.sources.files import (
    FILES_PER_LOAD,
    split_into_loads,
    is_listing,
    open_files,
    filter_by_suffix,
)
from partyframe.sources.parquet_files import SPLIT_BYTES, is_file_invalidating_error
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import materialize

RECORD_SCHEMA = "party string, name string, score bigint"
_TARGET_SCHEMA = (
    f"path string, {RECORD_SCHEMA}, record string, error string, outcome string"
)


def run(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_load: int = FILES_PER_LOAD,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Incrementally load the score files under a landing folder.

    Previously loaded files are not opened. New files are streamed regardless of name or size. Returns all valid
    records in the target table.
    """
    pending_df = _filter_new_files(
        open_files(spark, landing).drop("modified_at"), target
    )
    for batch_df in (
        split_into_loads(pending_df, files_per_load)
        if is_listing(pending_df)
        else [pending_df]
    ):
        _load(batch_df, target, piece_bytes)
    return read_scores(spark, target)


def load_new(files_df: DataFrame, target: str) -> None:
    """Load score files from a DataFrame with ``path`` and ``content`` columns, skipping those already loaded."""
    _load(_filter_new_files(files_df.select("path", "content"), target), target)


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """Return valid records with their source ``path``."""
    valid_df, withdrawn_df = (
        _read(spark, target, outcome) for outcome in ("good", "withdrawn")
    )
    if not withdrawn_df.isEmpty():
        valid_df = join_lookup(
            valid_df,
            materialize(withdrawn_df.select("path"), "withdrawn"),
            ["path"],
            "left_anti",
        )
    return valid_df.select("path", "party", "name", "score")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Return invalid records (including raw text) and unreadable files with their ``path`` and ``reason``."""
    withdrawn_df = first_per_key(_read(spark, target, "withdrawn"), ["path"], ["error"])
    return (
        _read(spark, target, "quarantined")
        .union(withdrawn_df)
        .select("path", col("error").alias("reason"), "record")
    )


def _load(files_df: DataFrame, target: str, piece_bytes: int = SPLIT_BYTES) -> None:
    is_invalid = col("error").isNotNull()
    outcome = when(col("is_file"), "loaded").when(
        is_file_invalidating_error(col("error")), "withdrawn"
    )
    outcome = outcome.when(is_invalid, "quarantined").otherwise("good")
    parsed_df = parse_deliveries(files_df, RECORD_SCHEMA, piece_bytes)
    validated_df = parsed_df.withColumns(
        {"record": when(is_invalid, col("record")), "outcome": outcome}
    ).drop("is_file")
    StoredTable(files_df.sparkSession, target).append(
        validated_df, partition_by=["outcome"]
    )


def _filter_new_files(files_df: DataFrame, target: str) -> DataFrame:
    spark = files_df.sparkSession
    files_df = filter_by_suffix(files_df, *RECORD_SUFFIXES)
    if not StoredTable(spark, target).versions():
        return files_df
    return exclude_loaded_files(files_df, _read(spark, target, "loaded").select("path"))


def _read(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    return (
        StoredTable(spark, target)
        .read(or_empty=_TARGET_SCHEMA)
        .filter(col("outcome") == outcome)
    )
