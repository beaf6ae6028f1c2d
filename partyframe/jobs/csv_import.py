"""Import CSV files with differing columns or column order into one stored table."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from partyframe.arrow import to_struct_type
from partyframe.errors import EmptyInputError
from partyframe.functions.names import make_unique_names
from partyframe.sources.csv_files import CsvFilesWithHeaders, build_string_schema
from partyframe.sources.files import FILES_PER_LOAD, split_into_loads, list_sources
from partyframe.storage.imports import ImportTarget
from partyframe.storage.tables import COMMIT_COLUMN
from partyframe.storage.workspace import materialize

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    sources: Sequence[str],
    target: str,
    schema: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Append CSV records to a table, matching columns by exact header name, and return the full table.

    Sources can be files, ``*`` glob patterns, or folders, which are scanned for .csv files. Previously imported files
    are skipped, and large files are split across tasks. Missing columns and empty fields become null. Without a schema,
    all header columns are read as strings and the table schema evolves to include new ones; names that are empty or
    collide case-insensitively with an existing column are numbered. Records that do not match their header or the
    column types are quarantined with their path and the reason.
    """
    table = ImportTarget(spark, target)
    loads = split_into_loads(
        table.pending(list_sources(spark, sources, [".csv"])), files_per_load
    )
    readers = [CsvFilesWithHeaders(files_df) for files_df in loads]
    read_schema = (
        to_struct_type(schema)
        if schema
        else build_string_schema(
            merge_header_names(readers, _get_stored_headers(table))
        )
    )
    if not read_schema.names:
        raise EmptyInputError(
            f"no file in {', '.join(sources)} has a header that names a column"
        )

    positional_names = [f"_{index}" for index in range(len(read_schema))]
    stored_names = make_unique_names(read_schema.names, taken=[COMMIT_COLUMN])
    columns = [
        col(name).alias(alias, metadata={"header": header})
        for name, alias, header in zip(
            positional_names, stored_names, read_schema.names
        )
    ]
    for files_df, reader in zip(loads, readers):
        parsed_df = reader.parse(read_schema)
        flat_df = parsed_df.select("location", "record", "checked.*").toDF(
            "path", "record", *positional_names, "reason"
        )
        is_invalid = col("reason").isNotNull()
        validated_df = materialize(
            flat_df.withColumns(
                {name: when(is_invalid, col(name)) for name in ("path", "record")}
            )
        )
        quarantine_df = validated_df.filter(is_invalid).select(
            "path", "reason", "record"
        )
        table.commit(
            files_df, validated_df.filter(~is_invalid).select(*columns), quarantine_df
        )
        if quarantine_count := quarantine_df.count():
            log.warning(
                "%d records were set aside; see the table set_aside in %s",
                quarantine_count,
                target,
            )
    return table.rows.read()


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Return quarantined records with their source ``path``, rejection ``reason`` and raw ``record`` text."""
    return ImportTarget(spark, target).set_aside()


def merge_header_names(
    readers: Iterable[CsvFilesWithHeaders], existing_names: Sequence[str] = ()
) -> list[str]:
    """Return ``existing_names`` followed by any additional column names in the file headers."""
    header_counts = reduce(
        or_, (Counter(reader.names()) for reader in readers), Counter()
    )
    return [*existing_names, *(header_counts - Counter(existing_names)).elements()]


def _get_stored_headers(table: ImportTarget) -> list[str]:
    fields = table.rows.read().schema if table.rows.versions() else []
    return [field.metadata.get("header", field.name) for field in fields]
