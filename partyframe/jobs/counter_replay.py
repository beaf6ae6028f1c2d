"""Replay every counter's calls from its initial value."""

from pyspark.sql import DataFrame, SparkSession

from partyframe.operators.counters import deduplicate_calls, final_values, replay_calls
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable


def run(spark: SparkSession, calls: str, counters: str, output: str) -> DataFrame:
    """Deduplicate retries and apply each counter's calls in order.

    Overwrites the ``answers`` (each applied call with the resulting value) and ``final_values`` tables, and returns
    ``answers``.
    """
    calls_df = read_validated_table(spark, calls, "counter_calls")
    counters_df = read_validated_table(
        spark, counters, "counters", ["counter_id", "initial_value"]
    )
    deduplicated_df = deduplicate_calls(calls_df).drop("received_at")
    responses_df = StoredTable(spark, output, "answers").replace(
        replay_calls(deduplicated_df, counters_df)
    )
    StoredTable(spark, output, "final_values").replace(
        final_values(responses_df, counters_df)
    )
    return responses_df
