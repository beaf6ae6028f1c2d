"""Incrementally ingest files from a landing folder into a table that any reader accepts as input.

The folder can be on any storage system the cluster is configured for. Files are committed in atomic loads, so an
interrupted run never stores a partial file. The next run resumes with the remaining files under the same run number.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from partyframe.session import default_settings
from partyframe.sources.deliveries import exclude_loaded_files
from partyframe.sources.files import (
    FILES_PER_LOAD,
    has_suffix,
    split_into_loads,
    list_folder,
    with_content,
)
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import materialize

log = logging.getLogger(__name__)

UNFINISHED_SUFFIX = ".tmp"
_SCHEMA = "path string, modified_at timestamp_ntz, content binary, load_no int"
# Spark's default open cost of 4 MB per file would create one task and one output file for every 32 small files.
_PACKING_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 << 10)}


def run(
    spark: SparkSession, landing: str, target: str, files_per_load: int = FILES_PER_LOAD
) -> DataFrame:
    """Recursively ingest the files under a landing folder whose paths are not yet in the table.

    Only new files are read. Incomplete uploads (.tmp) are left for a later run. Returns the full table: each file's
    relative ``path``, ``modified_at``, raw ``content`` and ``load_no``, the number of the run that ingested it.
    Runs are numbered from 1, including those that find no new files.
    """
    table = StoredTable(spark, target)
    runs_dir = filesystem.join(target, "_runs")
    load_no = 1 + sum(name.isdigit() for name in filesystem.list_names(spark, runs_dir))
    landing_df = list_folder(spark, landing).filter(~has_suffix(UNFINISHED_SUFFIX))
    stored_df = table.read(or_empty=_SCHEMA)
    for files_df in split_into_loads(
        exclude_loaded_files(landing_df, stored_df.select("path")), files_per_load
    ):
        # Materialize the file list so Spark knows it is small and broadcasts it instead of shuffling file contents.
        content_df = with_content(materialize(files_df, "files")).withColumn(
            "load_no", lit(load_no)
        )
        with default_settings(spark, _PACKING_SETTINGS):
            appended_df = table.append(content_df)
        log.info("run %d stored %d files", load_no, appended_df.count())
    if not table.versions():
        table.append(stored_df)
    filesystem.create_text(spark, filesystem.join(runs_dir, str(load_no)), landing)
    return table.read()
