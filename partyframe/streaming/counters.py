"""Streaming counters that produce a response for each incoming call.

A keyed stateful operator would send all calls for a hot counter to one task. Instead, state is stored in hash buckets:
each batch reads only the buckets for its counters, and applies the calls with the batch job's distributed running sums.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from partyframe.functions.integers import narrow
from partyframe.operators.counters import (
    COUNTER_KEY,
    apply_calls_in_arrival_order,
    restore_counter_states,
)
from partyframe.storage import filesystem
from partyframe.storage.keyed_state import KeyedState
from partyframe.storage.tables import StoredTable
from partyframe.streaming.sinks import for_each_batch

_STATE_SCHEMA = "counter_id bigint, exact_value decimal(38,0), last_seq bigint"
_RESPONSE_SCHEMA = "call_id bigint, counter_id bigint, seq bigint, applied boolean, exact_value decimal(38,0)"


def start_counters(
    calls: DataFrame,
    read_counters: Callable[[], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends a response for each call to the ``answers`` table and updates the counter ``state``.

    ``read_counters`` is called for every batch, so that counters created while the job runs get their initial values.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_call_batch(batch_df, read_counters(), output, batch_id)

    return for_each_batch(calls, process_batch, output, interval)


def process_call_batch(
    calls: DataFrame, counters: DataFrame, output: str, batch_id: int
) -> None:
    """Process one micro-batch, starting from the state before ``batch_id`` so that retries are idempotent."""
    spark = calls.sparkSession
    counter_ids = calls.select("counter_id").distinct()
    state = KeyedState(
        spark, filesystem.join(output, "state"), _STATE_SCHEMA, COUNTER_KEY
    ).open(counter_ids, batch_id)
    previous = restore_counter_states(counter_ids, state.rows, counters)

    responses = StoredTable(spark, output, "answers").append(
        apply_calls_in_arrival_order(calls, previous), batch_id
    )
    grouped = state.rows.union(
        responses.filter("applied").select("counter_id", "exact_value", "seq")
    ).groupBy("counter_id")
    agg_exprs = max_by("exact_value", "last_seq").alias("exact_value"), F.max(
        "last_seq"
    ).alias("last_seq")
    state.replace(grouped.agg(*agg_exprs))


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses to all processed calls, including ``applied`` and ``counter_value``."""
    responses = StoredTable(spark, output, "answers").read(or_empty=_RESPONSE_SCHEMA)
    return responses.withColumn("counter_value", narrow(col("exact_value"))).drop(
        "exact_value"
    )
