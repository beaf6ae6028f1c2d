"""Ingest TFRecord and tar shards into the training samples table, partitioned by party.

Each load first commits its shard manifest and quarantined records to the ``deliveries`` table under the target, then
commits its samples with the same load number. If it is interrupted between the two commits, the next run reprocesses
exactly the shards in the manifest.
"""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, isnull, lit, when, xxhash64

from partyframe.functions import vectors
from partyframe.operators.joins import join_lookup, filter_by_keys
from partyframe.sources import tar_shards
from partyframe.sources.decoding import make_record_decoder
from partyframe.sources.deliveries import decode_by_suffix, exclude_loaded_files
from partyframe.sources.files import open_files, filter_by_suffix
from partyframe.sources.generated import DEFAULT_PARTY_WIDTH
from partyframe.sources.json_lines import refuse_constant
from partyframe.sources.record_shards import read_examples
from partyframe.sources.tables import read_validated_table
from partyframe.storage.party_store import append_by_party
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import materialize

SUFFIXES = (".tfrecord", ".tar")
_COLUMNS = ["path", "sample_key", "party_id", "features"]


def run(spark: SparkSession, landing: str, parties: str, target: str) -> DataFrame:
    """Incrementally load samples from the shards under a landing folder.

    A sample is valid if its party is registered and its features are finite and match the party's declared dimension.
    Returns all valid samples in the target table, which is the input to the training jobs.
    """
    load_new(
        open_files(spark, landing),
        read_validated_table(spark, parties, "parties", ["party_id", "dim"]),
        target,
    )
    return read_samples(spark, target)


def load_new(files_df: DataFrame, parties_df: DataFrame, target: str) -> None:
    """Load shards from a DataFrame of files, skipping those already loaded."""
    spark = files_df.sparkSession
    shards_df = filter_by_suffix(files_df, *SUFFIXES).drop("party_id", "modified_at")
    samples_table = StoredTable(spark, target)
    deliveries_table = StoredTable(spark, target, "deliveries")

    def load_shards(batch_df: DataFrame, load_no: int) -> None:
        validated_df = materialize(_validate_samples(batch_df, parties_df), "shards")
        if load_no and validated_df.isEmpty():
            return
        is_valid = ~col("is_file") & isnull("reason")
        audit_df = validated_df.filter(~is_valid).select(
            "path", "sample_key", "reason", "is_file"
        )
        deliveries_table.append(audit_df.withColumn("load_no", lit(load_no)), load_no)
        valid_df = validated_df.filter(is_valid).select(
            *_COLUMNS, xxhash64("path", "sample_key").alias("sample_id")
        )
        append_by_party(valid_df, samples_table, load_no)

    last_load_no = max(deliveries_table.versions(), default=None)
    if last_load_no is None:
        return load_shards(shards_df, 0)
    manifest_df = deliveries_table.read().filter("is_file")
    if last_load_no not in samples_table.versions():
        load_shards(
            filter_by_keys(
                shards_df,
                manifest_df.filter(col("load_no") == last_load_no).select("path"),
            ),
            last_load_no,
        )
    return load_shards(
        exclude_loaded_files(shards_df, manifest_df.select("path")), last_load_no + 1
    )


def read_samples(spark: SparkSession, target: str) -> DataFrame:
    """Return valid samples with their shard ``path``, per-shard ``sample_key`` and a ``sample_id`` hashed from both."""
    return StoredTable(spark, target).read().select(*_COLUMNS, "sample_id")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Return invalid samples and corrupt shards with their ``path``, ``sample_key`` (if any) and ``reason``."""
    return (
        StoredTable(spark, target, "deliveries")
        .read()
        .filter(~col("is_file"))
        .select(*_COLUMNS[:2], "reason")
    )


def _validate_samples(shards_df: DataFrame, parties_df: DataFrame) -> DataFrame:
    decoders = {
        ".tfrecord": make_record_decoder(_read_tfrecord_samples),
        ".tar": make_record_decoder(_read_tar_samples),
    }
    decoded_df = decode_by_suffix(
        shards_df,
        decoders,
        "sample_key string, party_id string, features array<double>",
    )
    widths_df = parties_df.select(
        "party_id", coalesce("dim", lit(DEFAULT_PARTY_WIDTH)).alias("dim")
    )
    reason = (
        when(col("is_file") | col("error").isNotNull(), col("error"))
        .when(isnull("dim"), "unregistered party")
        .when(
            ~array_size("features").eqNullSafe(col("dim")),
            "not the party's number of features",
        )
        .when(~vectors.all_finite(col("features")), "features are not finite")
    )
    return join_lookup(decoded_df, widths_df, ["party_id"], "left").select(
        *_COLUMNS, "is_file", reason.alias("reason")
    )


def _read_tfrecord_samples(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    for record in read_examples(
        {"party_id": ("binary", False), "features": ("float", True)}, file
    ):
        sample = {"features": [], **record, "sample_key": str(record["record_no"])}
        try:
            yield sample | {
                "party_id": (
                    record["party_id"].decode() if "party_id" in record else None
                )
            }
        except UnicodeError:
            yield sample | {"party_id": None, "error": "party_id is not UTF-8"}


def _read_tar_samples(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    for sample in tar_shards.read_samples(file, extensions=["json"]):
        yield (
            sample | _parse_member(sample["members"]["json"])
            if "members" in sample
            else sample
        )


def _parse_member(content: bytes) -> dict[str, Any]:
    try:
        match json.loads(
            content.decode("utf-8-sig"), parse_int=float, parse_constant=refuse_constant
        ):
            case {"party_id": str(party), "features": list(values)} if all(
                type(value) is float for value in values
            ):
                return {"party_id": party.encode(), "features": values}
    except (ValueError, RecursionError) as exc:
        return {"error": f"unreadable JSON: {exc}"}
    return {"error": "not an object with a party_id and a list of features"}
