"""Queries over files delivered by parties. The underlying readers also accept ``sources.files.list_folder`` output."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from partyframe.federated.local import compute_local_gradients
from partyframe.federated.samples import filter_usable_samples
from partyframe.jobs import sample_ingest, score_ingest
from partyframe.jobs.file_import import decode, summarize_delivery_health, store_decoded
from partyframe.operators.joins import concat_tagged
from partyframe.operators.scores import HIGH_SCORE
from partyframe.plans.shared import WARM_START_WEIGHTS, explode_vector
from partyframe.sources.decoding import describe_files, get_valid_rows
from partyframe.sources.deliveries import RECORD_SUFFIXES
from partyframe.sources.files import select_files, filter_by_suffix
from partyframe.sources.json_lines import infer_schema, split_json_lines
from partyframe.sources.parquet_files import parse_parquet
from partyframe.sources.tables import load_table, ensure_parallelism
from partyframe.sources.tar_shards import describe_samples
from partyframe.sources.text import split_lines
from partyframe.storage.workspace import create_working_folder

PATH_SELECTORS = ("scores/*/*.csv", "*/*/resent/*", "logs/")


def score_file_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered score files and return the valid records."""
    output_dir = create_working_folder(spark, "ingested")
    score_ingest.load_new(
        _load_files_to_decode(spark, data_dir, *RECORD_SUFFIXES), output_dir
    )
    return score_ingest.read_scores(spark, output_dir)


def sample_shard_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered shards and return the samples that match their party's registered feature dimension."""
    shards = _load_files_to_decode(spark, data_dir, *sample_ingest.SUFFIXES)
    output_dir = create_working_folder(spark, "samples")
    sample_ingest.load_new(shards, load_table(spark, data_dir, "parties"), output_dir)
    return sample_ingest.read_samples(spark, output_dir).drop("sample_id")


def read_csv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record of the CSV score files, with an ``is_valid`` flag."""
    return _read_with_validity_flag(spark, data_dir, "csv").select(
        "path", "party", "name", "score", "is_valid"
    )


def read_json_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the JSON Lines score files, with an ``is_valid`` flag."""
    return _read_with_validity_flag(spark, data_dir, "jsonl").select(
        "path", "party", "name", "score", "is_valid"
    )


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions, pixel sum and pixel SHA-256 digest of each delivered image."""
    return _read_with_validity_flag(spark, data_dir, "png").select(
        "path",
        "is_valid",
        "width",
        "height",
        "channels",
        "pixel_sum",
        sha2("pixels", 256).alias("pixel_sha256"),
    )


def read_parquet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the high scores from the delivered Parquet files. Unreadable files are reported."""
    files = _load_files_to_decode(spark, data_dir, ".parquet")
    high_scores = parse_parquet(
        files, score_ingest.RECORD_SCHEMA, where=pc.field("score") >= HIGH_SCORE
    )
    return store_decoded(high_scores, create_working_folder(spark, "parquet-scores"))


def read_record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples from the TFRecord shards. Corrupt shards are reported."""
    records = decode(_load_files_to_decode(spark, data_dir, ".tfrecord"), "tfrecord")
    return store_decoded(records, create_working_folder(spark, "record-shards"))


def record_shard_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's local gradient from the samples in its TFRecord shards."""
    records = read_record_shards(spark, data_dir).withColumn(
        "features", col("features").cast("array<double>")
    )
    return explode_vector(
        compute_local_gradients(filter_usable_samples(records), WARM_START_WEIGHTS),
        "gradient",
    )


def read_tar_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extensions, size and digest of each sample in the tar shards. Corrupt shards are reported."""
    samples = describe_samples(
        decode(_load_files_to_decode(spark, data_dir, ".tar"), "tar")
    )
    return store_decoded(samples, create_working_folder(spark, "tar-shards"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parties' log files as one row per line."""
    return split_lines(
        filter_by_suffix(load_table(spark, data_dir, "party_files"), ".txt").select(
            "path", "content"
        )
    )


def read_paths_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and line feed counts for original CSV deliveries, all resent files and all logs."""
    matched_files = select_files(
        load_table(spark, data_dir, "party_files"), PATH_SELECTORS
    )
    return describe_files(matched_files).select("path", "num_bytes", "num_line_feeds")


def read_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modification time, size and SHA-256 digest of each delivered file."""
    file_metadata = describe_files(load_table(spark, data_dir, "party_files"))
    return file_metadata.select("path", "modified_at", "num_bytes", "sha256")


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the delivered JSON records."""
    return infer_schema(
        split_json_lines(_load_files_to_decode(spark, data_dir, ".jsonl"))
    )


def concat_party_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the score table with the delivered Parquet records, using each file's sender as the ``party``."""
    files = _load_files_to_decode(spark, data_dir, ".parquet", tag="party_id")
    delivered = get_valid_rows(
        decode(files, "parquet", "name string, score bigint")
    ).withColumnRenamed("party_id", "party")
    existing = load_table(spark, data_dir, "party_scores").select(
        "party", "name", "score"
    )
    return concat_tagged({"table": existing, "file": delivered}, "source")


def delivery_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the delivered data was readable, by party and file format."""
    return summarize_delivery_health(
        ensure_parallelism(load_table(spark, data_dir, "party_files"))
    )


def _load_files_to_decode(
    spark: SparkSession, data_dir: str, *suffixes: str, tag: str = "path"
) -> DataFrame:
    return ensure_parallelism(
        filter_by_suffix(load_table(spark, data_dir, "party_files"), *suffixes).select(
            tag, "content"
        )
    )


def _read_with_validity_flag(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    records = decode(_load_files_to_decode(spark, data_dir, f".{extension}"), extension)
    return records.withColumn("is_valid", col("error").isNull())
