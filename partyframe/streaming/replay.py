"""Read folders as streams and replay stored tables through streaming jobs, e.g. for backfills."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partyframe.operators.loads import DEFAULT_NUM_LOADS, split_into_loads
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.workspace import create_working_folder

# By default Spark ignores files over a week older than the newest one it has seen. Late files must still be processed.
_MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    batches: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Stream an input table in at least ``batches`` micro-batches, for jobs that do not depend on arrival order.

    The table is read in place unless it has too few files, in which case its ``columns`` are staged as smaller files.
    """
    df = load_table(spark, data_dir, name).select(*columns)
    folder = table_path(data_dir, name)
    if len(df.inputFiles()) < batches:
        folder = create_working_folder(spark, "inbox")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder, mode="append"
        )
        df = spark.read.schema(df.schema).parquet(folder)
    return watch_folder(
        spark, folder, df.schema, max(1, len(df.inputFiles()) // batches)
    )


def replay_in_order(
    df: DataFrame,
    column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = DEFAULT_NUM_LOADS,
) -> None:
    """Split ``df`` into batches by ``column`` and stage them in order, running the query to completion after each."""
    staging_folder = create_working_folder(df.sparkSession, "inbox")
    stream = watch_folder(df.sparkSession, staging_folder, df.schema)
    for batch_df in split_into_loads(df, column, batches):
        batch_df.write.parquet(staging_folder, mode="append")
        start_query(stream).awaitTermination()
