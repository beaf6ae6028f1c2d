"""Intermediate results that survive executor loss, stored under ``spark.checkpoint.dir``."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from partyframe.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        filesystem.create_transient_folder(spark, tempfile.gettempdir(), "partyframe")
    )
    return spark.sparkContext.getCheckpointDir()


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return filesystem.create_transient_folder(spark, get_shared_folder(spark), label)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it, avoiding recomputation."""
    spark = rows.sparkSession
    location = filesystem.join(create_working_folder(spark, label), "data")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_wildcards(location))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
