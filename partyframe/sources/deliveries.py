"""Read mixed-format files in a single scan, choosing the parser by file suffix."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, struct, when
from pyspark.sql.types import StructType

from partyframe.arrow import to_struct_type, records_to_batches
from partyframe.operators.joins import concat, join_history, filter_by_keys
from partyframe.sources.csv_files import validate_csv, extract_csv_records, parse_csv
from partyframe.sources.decoding import (
    Decoder,
    SourceFile,
    decode_files,
    make_record_decoder,
)
from partyframe.sources.files import (
    SOURCE_COLUMNS,
    has_suffix,
    is_listing,
    filter_by_suffix,
)
from partyframe.sources.json_lines import (
    validate_json,
    is_non_blank,
    split_json_lines,
    parse_json,
)
from partyframe.sources.parquet_files import (
    SPLIT_BYTES,
    decode_parquet,
    split_parquet_files,
)
from partyframe.sources.text import extract_lines

RECORD_SUFFIXES = (".csv", ".jsonl", ".parquet")


def exclude_loaded_files(files_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return files whose ``path`` is not in ``loaded_df``. Only paths are compared, to avoid shuffling content."""
    if is_listing(files_df):
        return join_history(files_df, loaded_df, ["path"], "left_anti")
    return filter_by_keys(
        files_df,
        join_history(files_df.select("path"), loaded_df, ["path"], "left_anti"),
    )


def decode_by_suffix(
    files_df: DataFrame, decoders: Mapping[str, Decoder], schema: StructType | str
) -> DataFrame:
    """Decode each file with the decoder for its suffix, adding one ``is_file`` marker row per file."""

    def decode(source: SourceFile, arrow_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if source.piece == 0:
            yield from records_to_batches([{"is_file": True}], arrow_schema)
        for suffix, decoder in decoders.items():
            if source.path.endswith(suffix):
                yield from decoder(source, arrow_schema)

    schema_with_marker = StructType([*to_struct_type(schema)]).add("is_file", "boolean")
    return decode_files(files_df, decode, schema_with_marker).fillna(False, ["is_file"])


def parse_deliveries(
    files_df: DataFrame,
    schema: StructType | str,
    split_bytes: int = SPLIT_BYTES,
    others: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Parse CSV, JSON Lines, Parquet and ``others`` like :func:`decode_by_suffix`, keeping raw text in ``record``.

    The caller must discard the records of any Parquet file with an error matching ``is_file_invalidating_error``.
    This is deferred because the caller already stores or counts the rows.
    """
    schema = to_struct_type(schema)
    result_cols = [*schema.names, "error"]

    def decode_parquet_columns(
        source: SourceFile, arrow_schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for batch in decode_parquet(
            source, pa.schema(map(arrow_schema.field, result_cols))
        ):
            columns = [
                batch[name] if name in result_cols else pa.nulls(len(batch))
                for name in arrow_schema.names
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    decoders = {".parquet": decode_parquet_columns, **(others or {})}
    is_text = has_suffix(".csv", ".jsonl")
    if is_listing(files_df):
        dfs = [
            decode_by_suffix(
                split_parquet_files(files_df.filter(~is_text), split_bytes),
                decoders,
                schema,
            ),
            files_df.filter(is_text)
            .drop(*SOURCE_COLUMNS)
            .withColumn("is_file", lit(True)),
            parse_csv(filter_by_suffix(files_df, ".csv"), schema),
            parse_json(split_json_lines(filter_by_suffix(files_df, ".jsonl")), schema),
        ]
        return concat(dfs).fillna(False, ["is_file"])

    decoders |= dict.fromkeys(
        [".csv", ".jsonl"], make_record_decoder(lambda file: [{"content": file.read()}])
    )
    df = decode_by_suffix(
        files_df, decoders, StructType([*schema]).add("content", "binary")
    )
    content = col("content")
    record = col("record")
    is_csv = has_suffix(".csv")
    raw_records = when(is_csv, extract_csv_records(content)).otherwise(
        extract_lines(content, line_feed_only=True)
    )
    passthrough_cols = [*files_df.drop(*SOURCE_COLUMNS).columns, "is_file"]
    df = df.select(
        *passthrough_cols,
        content.isNull().alias("_is_typed"),
        struct(*result_cols).alias("_typed"),
        content
    )
    df = df.withColumn("record", explode_outer(raw_records)).drop("content")
    df = df.filter(
        col("_is_typed") | (is_csv & record.isNotNull()) | is_non_blank(record)
    )
    df = validate_json(
        validate_csv(df, when(is_csv, record), schema, "_csv"),
        when(~is_csv, record),
        schema,
        "_json",
    )
    validated_record = (
        when(col("_is_typed"), col("_typed"))
        .when(is_csv, col("_csv"))
        .otherwise(col("_json"))
    )
    return df.withColumn("_checked", validated_record).select(
        *passthrough_cols, "_checked.*", "record"
    )
