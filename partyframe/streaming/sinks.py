"""Exactly-once streaming sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from partyframe.session import default_settings, parallelism
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_rows(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet table."""
    writer = stream.writeStream.format("parquet").option(
        "path", filesystem.join(output, "rows")
    )
    return _start(writer, output, interval)


def read_appended_rows(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read the rows committed by :func:`append_rows`."""
    return spark.read.schema(schema).parquet(filesystem.join(output, "rows"))


def upsert_changes(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregation after each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, output, "rows")
        if batch_id in table.versions():
            # The batch was written before a restart, but must still be evaluated for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, keys, batch_id)

    spark = aggregated_df.sparkSession
    # The number of state partitions is fixed on the first run, and adaptive query execution cannot adjust it.
    with default_settings(
        spark,
        {
            **_STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
        },
    ):
        return _start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            output,
            interval,
        )


def read_upserted_rows(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read the rows committed by :func:`upsert_changes`."""
    return StoredTable(spark, output, "rows").read(or_empty=schema)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch.

    A batch may be replayed after a restart, so the callback must use versioned writes to be idempotent.
    """
    return _start(stream.writeStream.foreachBatch(process_batch), output, interval)


def _start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", filesystem.join(output, "checkpoint")
    ).start()
