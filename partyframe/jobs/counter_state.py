"""Incrementally update a table of counter values from successive loads of calls.

The ``calls`` table records every applied call, so retries are deduplicated across loads and a late-arriving call with a
low ``seq`` is not mistaken for a retry. The ``values`` table has one row per called counter. It is committed last,
which marks the load as complete. Both tables are bucketed, so a load reads only the buckets for its own keys. A call
whose ``seq`` exceeds its counter's high-water mark cannot be a retry and is added to ``calls`` without a lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, raise_error, struct, when

from partyframe.functions.integers import exact_sum, narrow
from partyframe.operators.counters import (
    ARRIVAL_ORDER,
    CALL_KEY,
    COUNTER_KEY,
    call_amount,
    deduplicate_calls,
    restore_counter_states,
)
from partyframe.operators.joins import join_history, join_lookup
from partyframe.sources.tables import read_validated_table
from partyframe.storage import filesystem
from partyframe.storage.keyed_state import KeyedState
from partyframe.storage.workspace import materialize

_LEDGER_SCHEMA = (
    "counter_id bigint, seq bigint, received_at timestamp_ntz, call_id bigint"
)
_VALUE_SCHEMA = "counter_id bigint, exact_value decimal(38,0), last_seq bigint, updated_at timestamp_ntz"


def run(
    spark: SparkSession, calls: str, counters: str, output: str, load_no: int
) -> DataFrame:
    """Merge one numbered load of calls into the table of counter values, and return that table."""
    counters_df = read_validated_table(
        spark, counters, "counters", ["counter_id", "initial_value"]
    )
    apply_load(
        read_validated_table(spark, calls, "counter_calls"),
        counters_df,
        output,
        load_no,
    )
    return read_values(spark, output)


def apply_load(
    calls: DataFrame, counters: DataFrame, output: str, load_no: int
) -> None:
    """Apply one load of calls. Loads must be numbered in the order their calls were received.

    Committed loads are skipped, so all loads can safely be replayed after an interruption. Resubmitting the same calls
    under a new load number is also a no-op.
    """
    spark = calls.sparkSession
    ledger = KeyedState(
        spark, filesystem.join(output, "calls"), _LEDGER_SCHEMA, CALL_KEY
    )
    value_state = _get_value_state(spark, output)
    committed_loads = value_state.versions()
    if load_no in committed_loads:
        return
    if incomplete_loads := set(ledger.versions()) - {*committed_loads, load_no}:
        raise ValueError(
            f"load {min(incomplete_loads)} was interrupted; apply it again before load {load_no}"
        )

    incoming_df = deduplicate_calls(calls).select(
        *CALL_KEY, *ARRIVAL_ORDER, call_amount().alias("amount")
    )
    last_seq_df = value_state.open(calls, load_no).rows.select("counter_id", "last_seq")
    possible_retries_df = join_lookup(
        calls.select(*CALL_KEY), last_seq_df, COUNTER_KEY
    ).filter(col("seq") <= col("last_seq"))
    new_calls_df = materialize(
        _filter_new_calls(incoming_df, ledger.open(possible_retries_df, load_no).rows),
        "calls",
    )
    ledger.add(new_calls_df, load_no)
    deltas_df = new_calls_df.groupBy("counter_id").agg(
        exact_sum(col("amount")).alias("added"),
        F.max("seq").alias("seq"),
        F.max("received_at").alias("received_at"),
    )
    previous_state = value_state.open(deltas_df, load_no)
    updated_df = restore_counter_states(
        deltas_df, previous_state.rows, counters
    ).select(
        "counter_id",
        (col("exact_value") + col("added")).alias("exact_value"),
        greatest("last_seq", "seq").alias("last_seq"),
        greatest("updated_at", "received_at").alias("updated_at"),
    )
    previous_state.replace(updated_df)


def read_values(spark: SparkSession, output: str) -> DataFrame:
    """Return each called counter's value, highest ``seq`` and last update time, as of the last committed load."""
    state_df = _get_value_state(spark, output).read()
    return state_df.select(
        "counter_id",
        narrow(col("exact_value")).alias("counter_value"),
        "last_seq",
        "updated_at",
    )


def _get_value_state(spark: SparkSession, output: str) -> KeyedState:
    return KeyedState(
        spark, filesystem.join(output, "values"), _VALUE_SCHEMA, COUNTER_KEY
    )


def _filter_new_calls(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the calls not yet in the ledger. A duplicate that predates the recorded call raises an error."""
    arrival = struct(*ARRIVAL_ORDER)
    recorded = col("counted")
    order_error = raise_error(
        "a load holds an earlier copy of a counted call; apply loads in order of received_at"
    )
    joined_df = join_history(
        incoming_df,
        ledger_df.select(*CALL_KEY, arrival.alias("counted")),
        CALL_KEY,
        "left",
    )
    return joined_df.filter(
        when(arrival < recorded, order_error).otherwise(recorded.isNull())
    ).drop("counted")
