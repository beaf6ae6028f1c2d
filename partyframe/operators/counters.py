"""Independent integer counters, incremented and read by ordered calls.

A counter starts at its ``initial_value``, or at 0 if that is null or the counter is not in the counters table. An
``increment`` call adds its ``delta`` (1 if null); all other calls are read-only. Arithmetic is exact: a value that
overflows 64 bits is reported as null, and later calls continue from the exact value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from partyframe.functions.integers import exact_sum, narrow, widen
from partyframe.operators.joins import filter_by_keys
from partyframe.operators.ordering import first_per_key
from partyframe.operators.running import (
    RANGE_COLUMN,
    position_blocks,
    with_running_aggregate,
    with_range_id,
)
from partyframe.operators.skew import (
    HOT_KEY_THRESHOLD,
    find_hot_keys,
    split_by_hot_keys,
)

COUNTER_KEY = ["counter_id"]
CALL_KEY = ["counter_id", "seq"]
ARRIVAL_ORDER = ["received_at", "call_id"]
DEFAULT_DELTA = 1


def is_increment() -> Column:
    """Return a predicate that matches ``increment`` calls."""
    return col("method") == "increment"


def call_amount() -> Column:
    """Return the amount a call adds to its counter, which is 0 for reads."""
    return when(is_increment(), coalesce("delta", lit(DEFAULT_DELTA))).otherwise(0)


def deduplicate_calls(calls_df: DataFrame) -> DataFrame:
    """Drop retries, keeping the earliest arrival for each counter and ``seq``."""
    return first_per_key(calls_df, CALL_KEY, ARRIVAL_ORDER)


def replay_calls(calls_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Replay the output of :func:`deduplicate_calls` in ``seq`` order, adding the ``counter_value`` after each call."""
    initial_df = counters_df.select(
        "counter_id", widen(col("initial_value")).alias("amount")
    )
    amounts_df = calls_df.withColumn("amount", widen(call_amount()))
    running_df = with_running_aggregate(
        amounts_df,
        F.sum,
        "amount",
        COUNTER_KEY,
        ["seq"],
        position_blocks("seq"),
        initial_df,
    )
    return running_df.select(
        *calls_df.columns, narrow(_value_after_call()).alias("counter_value")
    )


def final_values(calls_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Compute the final ``counter_value`` and ``num_increments`` of every counter in either input.

    ``calls_df`` must already be deduplicated; see :func:`deduplicate_calls`.
    """
    amounts_df = calls_df.select(
        "counter_id",
        call_amount().alias("amount"),
        is_increment().alias("is_increment"),
    )
    initial_df = counters_df.select(
        "counter_id",
        coalesce("initial_value", lit(0)).alias("amount"),
        lit(False).alias("is_increment"),
    )
    return (
        amounts_df.unionByName(initial_df)
        .groupBy("counter_id")
        .agg(
            narrow(exact_sum(col("amount"))).alias("counter_value"),
            count_if("is_increment").alias("num_increments"),
        )
    )


def restore_counter_states(
    requested_df: DataFrame, states_df: DataFrame, counters_df: DataFrame
) -> DataFrame:
    """Join ``requested_df``, which must have one row per counter, to the saved state in ``states_df``.

    A counter with no saved state gets its initial value as ``exact_value`` and null in the other state columns. Only
    these new counters are looked up in ``counters_df``, which is not scanned if there are none.
    """
    new_ids_df = requested_df.select("counter_id").join(
        states_df, "counter_id", "left_anti"
    )
    initial_df = requested_df.join(
        filter_by_keys(counters_df.select("counter_id", "initial_value"), new_ids_df),
        "counter_id",
        "left",
    )
    start_value = coalesce("exact_value", widen(coalesce("initial_value", lit(0))))
    return (
        initial_df.join(states_df, "counter_id", "left")
        .withColumn("exact_value", start_value)
        .drop("initial_value")
    )


def apply_calls_in_arrival_order(
    calls_df: DataFrame, states_df: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Process calls in arrival order, as a live counter would.

    A call is ``applied`` only if its ``seq`` exceeds that of every earlier arrival, so retries and out-of-order calls
    have no effect. ``exact_value`` is the counter's value just after the call arrived. ``states_df`` holds the
    ``exact_value`` and ``last_seq`` from which each counter resumes.
    """
    # Model the saved state as a synthetic call that adds the full value. Its timestamp is null, so it sorts first.
    initial_df = states_df.select(
        "counter_id", col("last_seq").alias("seq"), col("exact_value").alias("amount")
    )
    events_df = calls_df.select(
        *CALL_KEY, *ARRIVAL_ORDER, widen(call_amount()).alias("amount")
    )
    events_df = events_df.unionByName(initial_df, allowMissingColumns=True)

    hot_keys = find_hot_keys(calls_df, COUNTER_KEY, hot_rows)
    if hot_keys is None:
        return _apply_calls(events_df, blocks=[])
    regular_df, hot_df = split_by_hot_keys(events_df, hot_keys)
    partitioned_df = with_range_id(hot_df, [*COUNTER_KEY, *ARRIVAL_ORDER])
    return _apply_calls(regular_df, blocks=[]).unionByName(
        _apply_calls(partitioned_df, blocks=[col(RANGE_COLUMN)])
    )


def _apply_calls(events_df: DataFrame, blocks: list[Column]) -> DataFrame:
    flagged_df = (
        with_running_aggregate(
            events_df, F.max, "seq", COUNTER_KEY, ARRIVAL_ORDER, blocks
        )
        .withColumn("applied", col("before").isNull() | (col("seq") > col("before")))
        .withColumn("amount", when(col("applied"), col("amount")).otherwise(0))
        .drop("before")
    )
    results_df = with_running_aggregate(
        flagged_df, F.sum, "amount", COUNTER_KEY, ARRIVAL_ORDER, blocks
    ).filter(col("call_id").isNotNull())
    return results_df.select(
        "call_id", *CALL_KEY, "applied", _value_after_call().alias("exact_value")
    )


def _value_after_call() -> Column:
    return coalesce("before", lit(0)) + col("amount")
