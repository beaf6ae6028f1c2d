"""Import files from a landing folder as decoded records, text lines, an inferred schema or a file inventory.

Each job also accepts a table of collected files in place of the folder.
"""

import codecs
import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, regexp_extract

from partyframe.jobs.score_ingest import RECORD_SCHEMA
from partyframe.sources.csv_files import parse_csv
from partyframe.sources.decoding import (
    READ_BYTES,
    get_decode_errors,
    describe_files,
    get_valid_rows,
    make_record_decoder,
)
from partyframe.sources.deliveries import RECORD_SUFFIXES, parse_deliveries
from partyframe.sources.files import has_suffix, open_files, filter_by_suffix
from partyframe.sources.images import UNSUPPORTED, parse_images, read_image
from partyframe.sources.json_lines import infer_schema, split_json_lines, parse_json
from partyframe.sources.parquet_files import parse_parquet
from partyframe.sources.record_shards import (
    SAMPLE_SCHEMA,
    parse_record_shards,
    read_examples,
)
from partyframe.sources.tar_shards import parse_tar_shards, read_samples
from partyframe.sources.text import split_lines
from partyframe.storage.tables import StoredTable

log = logging.getLogger(__name__)

# Maps each file extension to a reader that takes a DataFrame of files and an optional schema.
READERS: dict[str, Callable[[DataFrame, str | None], DataFrame]] = {
    "csv": lambda files_df, schema: parse_csv(files_df, schema or RECORD_SCHEMA),
    "jsonl": lambda files_df, schema: parse_json(
        split_json_lines(files_df), schema or RECORD_SCHEMA
    ),
    "parquet": lambda files_df, schema: parse_parquet(
        files_df, schema or RECORD_SCHEMA
    ),
    "tfrecord": lambda files_df, schema: parse_record_shards(
        files_df, schema or SAMPLE_SCHEMA
    ),
    "png": lambda files_df, schema: parse_images(files_df),
    "tar": lambda files_df, schema: parse_tar_shards(files_df),
}


def run(
    spark: SparkSession,
    landing: str,
    extension: str,
    output: str,
    schema: str | None = None,
    selectors: Sequence[str] = (),
) -> DataFrame:
    """Decode the files with the given extension under a landing folder.

    Overwrites the table at ``output``, recording corrupt data as rows with an ``error``, and returns the valid rows.
    """
    return store_decoded(
        decode(open_files(spark, landing, selectors), extension, schema), output
    )


def run_lines(
    spark: SparkSession, landing: str, output: str, suffix: str = ".txt"
) -> DataFrame:
    """Store the text files under a landing folder as one row per line."""
    return StoredTable(spark, output).replace(
        split_lines(filter_by_suffix(open_files(spark, landing), suffix))
    )


def run_schema_inference(
    spark: SparkSession, landing: str, output: str, suffix: str = ".jsonl"
) -> DataFrame:
    """Infer and store the schema of the JSON Lines files under a landing folder."""
    lines_df = split_json_lines(filter_by_suffix(open_files(spark, landing), suffix))
    return StoredTable(spark, output).replace(infer_schema(lines_df))


def run_inventory(
    spark: SparkSession, landing: str, output: str, selectors: Sequence[str] = ()
) -> DataFrame:
    """Store each landing file's modification time, size and digest, optionally filtering by ``selectors``."""
    return StoredTable(spark, output).replace(
        describe_files(open_files(spark, landing, selectors)).drop("content")
    )


def decode(files_df: DataFrame, extension: str, schema: str | None = None) -> DataFrame:
    """Decode the files matching ``extension`` with its registered reader."""
    if extension not in READERS:
        raise ValueError(
            f"there is no reader for {extension!r}; choose from {list(READERS)}"
        )
    return READERS[extension](filter_by_suffix(files_df, f".{extension}"), schema)


def store_decoded(decoded_df: DataFrame, output: str) -> DataFrame:
    """Store all decoded rows and return the valid ones. Storing first avoids decoding again to report errors."""
    stored_df = StoredTable(decoded_df.sparkSession, output).replace(decoded_df)
    if error_count := get_decode_errors(stored_df).count():
        log.warning(
            "%d files or records are damaged; see the rows of %s that have an error",
            error_count,
            output,
        )
    return get_valid_rows(stored_df)


def summarize_delivery_health(files_df: DataFrame) -> DataFrame:
    """Count files, corrupt files, valid records and errors per party and ``extension`` in a single scan.

    A log file counts as one record and is corrupt if it is not valid UTF-8. ``unsupported_files`` counts files that no
    reader can validate: blobs, incomplete uploads, and valid images in an unsupported format.
    """
    readers = {
        ".png": read_image,
        ".tar": read_samples,
        ".tfrecord": partial(read_examples, {}),
        ".txt": _check_log,
    }
    extra_decoders = {
        suffix: make_record_decoder(reader) for suffix, reader in readers.items()
    }
    parsed_df = parse_deliveries(
        files_df.drop("modified_at"), RECORD_SCHEMA, others=extra_decoders
    )
    is_unsupported = col("error").startswith(UNSUPPORTED) | ~has_suffix(
        *RECORD_SUFFIXES, *extra_decoders
    )
    file_stats_df = parsed_df.groupBy("party_id", "path").agg(
        count_if(~col("is_file") & isnull("error")).alias("good"),
        count_if(~is_unsupported).alias("bad"),
        bool_or(is_unsupported).alias("is_unsupported"),
    )
    return file_stats_df.groupBy(
        "party_id", regexp_extract("path", r"\.([^./]*)\z", 1).alias("extension")
    ).agg(
        count("*").alias("num_files"),
        count_if(col("bad") > 0).alias("damaged_files"),
        count_if("is_unsupported").alias("unsupported_files"),
        F.sum("good").alias("good_records"),
        F.sum("bad").alias("num_errors"),
    )


def _check_log(file: pa.NativeFile) -> Iterator[dict[str, str]]:
    try:
        deque(
            codecs.iterdecode(iter(partial(file.read, READ_BYTES), b""), "utf-8"),
            maxlen=0,
        )
        yield {}
    except UnicodeDecodeError:
        yield {"error": "invalid UTF-8"}
