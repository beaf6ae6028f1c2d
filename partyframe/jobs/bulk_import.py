"""Bulk import selected columns and rows from files of any size into a single stored table."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from partyframe.arrow import to_struct_type
from partyframe.functions.names import make_unique_names, quote_names
from partyframe.jobs.csv_import import merge_header_names
from partyframe.operators.joins import concat
from partyframe.sources.csv_files import (
    CsvFilesWithHeaders,
    build_string_schema,
    infer_types,
)
from partyframe.sources.files import FILES_PER_LOAD, split_into_loads, list_sources
from partyframe.sources.json_lines import validate_json, is_non_blank
from partyframe.sources.scans import scan
from partyframe.sources.text import scan_lines
from partyframe.storage.imports import ImportTarget

# Supported formats and the file extensions matched when listing a directory.
SUFFIXES = {"parquet": (".parquet",), "jsonl": (".jsonl", ".json"), "csv": (".csv",)}


def run(
    spark: SparkSession,
    sources: Sequence[str],
    file_format: str,
    target: str,
    columns: Sequence[str] = (),
    condition: str = "true",
    schema: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Append the selected columns and rows from Parquet, JSON Lines or CSV files to a table.

    Sources can be files, ``*`` glob patterns or directories, which are filtered by the format's file extensions. If no
    schema is given it is inferred, which costs an extra pass for text formats. Any number of files can be loaded, in
    batches, and files already imported with the same format, columns and condition are skipped. An invalid record
    fails the import, and nothing from its batch is committed.

    Returns the full target table. Its first column, ``format``, holds each row's source format and is named
    ``format_2`` if the imported data already has a ``format`` column.
    """
    table = ImportTarget(
        spark, target, json.dumps([file_format, list(columns), condition])
    )
    batches = split_into_loads(
        table.pending(_list(spark, sources, file_format)), files_per_load
    )
    for files, records in zip(
        batches, _read(batches, file_format, schema) if batches else ()
    ):
        selected = records.filter(condition).select(*columns or ["*"])
        (format_col,) = make_unique_names(["format"], taken=selected.columns)
        table.commit(files, selected.select(lit(file_format).alias(format_col), "*"))
    return table.rows.read()


def read_files(
    spark: SparkSession,
    sources: Sequence[str],
    file_format: str,
    schema: str | None = None,
) -> DataFrame:
    """Read files into a DataFrame, matching columns by name. Uses Spark scans for any file name or storage backend.

    Large files of any format are split across tasks, and Parquet supports column pruning and predicate pushdown. Text
    formats are read as lines and validated here, because Spark's parsers would accept malformed records.
    """
    return next(_read([_list(spark, sources, file_format)], file_format, schema))


def _list(spark: SparkSession, sources: Sequence[str], file_format: str) -> DataFrame:
    if file_format not in SUFFIXES:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(SUFFIXES)}"
        )
    return list_sources(spark, sources, SUFFIXES[file_format])


def _read(
    batches: Sequence[DataFrame], file_format: str, schema: str | None
) -> Iterator[DataFrame]:
    """Return one DataFrame per batch of files, all with the same schema."""
    if file_format == "csv":
        csv_batches = [CsvFilesWithHeaders(files) for files in batches]

        def parse(read_schema: StructType) -> list[DataFrame]:
            return [_unpack_or_fail(files.parse(read_schema)) for files in csv_batches]

        return iter(
            parse(
                to_struct_type(
                    schema
                    or infer_types(
                        concat(
                            parse(build_string_schema(merge_header_names(csv_batches)))
                        )
                    )
                )
            )
        )

    spark_format, options = (
        ("json", {}) if file_format == "jsonl" else ("parquet", {"mergeSchema": "true"})
    )
    read_schema = to_struct_type(
        schema
        or concat([scan(files, spark_format, **options) for files in batches]).schema
    )
    if file_format == "parquet":
        return (scan(files, spark_format, read_schema) for files in batches)
    line_batches = (
        scan_lines(files, line_feed_only=True).filter(is_non_blank(col("line")))
        for files in batches
    )
    return (
        _unpack_or_fail(validate_json(lines, col("line"), read_schema, "checked"))
        for lines in line_batches
    )


def _unpack_or_fail(parsed: DataFrame) -> DataFrame:
    """Expand the ``checked`` struct, whose fields may have arbitrary names, into columns.

    A validation error fails the job regardless of downstream projections or filters.
    """
    records = parsed.select("location", "checked.*")
    renamed = records.toDF("_path", *records.columns[1:-1], "_error")
    error_expr = raise_error(concat_ws(": ", "_path", "_error"))
    fields = struct(*quote_names(renamed.columns[1:-1]))
    # As a filter, this check could be reordered after the caller's condition, which would silently drop an invalid
    # record because its fields are null.
    return renamed.select(
        inline(when(isnull("_error"), array(fields)).otherwise(error_expr))
    )
