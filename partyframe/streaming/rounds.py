"""Streaming coordinator that closes each round once all parties have reported and updates each run's model.

Closed rounds are appended to the ``finished`` table, which later batches never read. Each batch instead reads
hash-bucketed state for its own rounds and runs, as of the start of the batch:

* ``waiting`` holds the accepted updates for open rounds. They are evicted when their round closes.
* ``closed`` holds each run's low watermark (rounds 1 through the watermark are fully processed) and the finished rounds
  above it, which are evicted as the watermark advances. Both are used to detect late updates.
* ``models`` holds the weights of runs with at least one applied round.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from partyframe.federated.averaging import ROUND_KEYS
from partyframe.federated.history import (
    get_latest_models,
    plan_round_blocks,
    run_models,
    compute_trajectories,
)
from partyframe.federated.models import with_defaults
from partyframe.federated.rosters import (
    find_missing_parties,
    aggregate_complete_rounds,
    deduplicate_updates,
    filter_valid_updates,
)
from partyframe.operators.joins import join_history, join_lookup, filter_by_keys
from partyframe.operators.ordering import first_per_key
from partyframe.storage import filesystem
from partyframe.storage.keyed_state import KeyedState
from partyframe.storage.tables import StoredTable, side_by_side
from partyframe.streaming.sinks import for_each_batch

log = logging.getLogger(__name__)

UPDATE_COLUMNS = ["update_id", *ROUND_KEYS, "party_id", "gradient", "num_samples"]
_FINISHED_SCHEMA = (
    "run_id bigint, round_no int, gradient array<double>, num_parties bigint, total_samples bigint, "
    "closing_update_id bigint, fingerprint bigint"
)
# Schema and key columns for each state table.
_STATES = {
    "waiting": (
        "update_id bigint, run_id bigint, round_no int, party_id string, gradient array<double>, num_samples bigint, "
        "expected_parties int",
        ROUND_KEYS,
    ),
    "closed": (
        "run_id bigint, round_no int, gradient array<double>, is_mark boolean",
        ["run_id"],
    ),
    "models": ("run_id bigint, weights array<double>, rounds_applied int", ["run_id"]),
}


def start_rounds(
    updates: DataFrame,
    read_runs: Callable[[], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each round's weighted gradient to ``finished`` exactly once, however late its last update arrives.

    ``read_runs`` is called for every batch to pick up runs created while the job is running.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_rounds(batch_df, read_runs(), output, batch_id)

    return for_each_batch(
        updates.select(*UPDATE_COLUMNS), process_batch, output, interval
    )


def start_models(
    updates: DataFrame,
    read_runs: Callable[[], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_rounds`, but also apply finished rounds to ``models`` strictly in round order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_rounds(batch_df, read_runs(), output, batch_id, with_models=True)

    return for_each_batch(
        updates.select(*UPDATE_COLUMNS), process_batch, output, interval
    )


def close_rounds(
    updates: DataFrame,
    runs: DataFrame,
    output: str,
    batch_id: int,
    with_models: bool = False,
) -> None:
    """Merge a batch of updates into the open rounds and write the rounds it completes. Retries are idempotent."""
    spark = updates.sparkSession
    waiting_state, closed_state = (
        state(spark, output, name).open(updates, batch_id)
        for name in ("waiting", "closed")
    )
    runs = filter_by_keys(runs, updates.select("run_id"))
    new_updates = _exclude_closed_rounds(
        filter_valid_updates(updates.select(*UPDATE_COLUMNS), runs), closed_state.rows
    )
    deduped = deduplicate_updates(new_updates.unionByName(waiting_state.rows))
    closed = StoredTable(spark, output, "finished").append(
        aggregate_complete_rounds(deduped), batch_id, order=ROUND_KEYS
    )
    log.info("batch %d finished %d rounds", batch_id, closed.count())

    merged_state = closed_state.rows.union(
        closed.select(*ROUND_KEYS, "gradient", lit(False))
    )
    with side_by_side(spark, len(_STATES)) as submit:
        submit(waiting_state.replace, deduped.join(closed, ROUND_KEYS, "left_anti"))
        submit(
            closed_state.replace,
            _advance_watermarks(merged_state, runs if with_models else None),
        )
        if with_models:
            submit(
                _apply_rounds,
                merged_state.filter(~col("is_mark")),
                closed,
                runs,
                output,
                batch_id,
            )


def read_finished_rounds(spark: SparkSession, output: str) -> DataFrame:
    """Read all rounds finished so far."""
    return StoredTable(spark, output, "finished").read(or_empty=_FINISHED_SCHEMA)


def read_pending_parties(runs: DataFrame, output: str) -> DataFrame:
    """Return the parties missing from each open round, without scanning closed rounds. Safe to call at any time."""
    return find_missing_parties(
        state(runs.sparkSession, output, "waiting").read(), runs
    )


def read_models(runs: DataFrame, output: str) -> DataFrame:
    """Read each run's current model, or its initial model if no round has been applied yet."""
    return _restore_models(runs, state(runs.sparkSession, output, "models").read())


def state(spark: SparkSession, output: str, name: str) -> KeyedState:
    """Return the coordinator's state table with the given name."""
    return KeyedState(spark, filesystem.join(output, name), *_STATES[name])


def _restore_models(runs: DataFrame, model_state: DataFrame) -> DataFrame:
    progress = model_state.select(
        "run_id", struct("weights", "rounds_applied").alias("progress")
    )
    return (
        join_history(run_models(runs), progress, ["run_id"], "left")
        .withColumns(
            {
                name: coalesce(f"progress.{name}", name)
                for name in ("weights", "rounds_applied")
            }
        )
        .drop("progress")
    )


def _get_round_watermarks(state_df: DataFrame) -> DataFrame:
    watermark = coalesce(F.max(when(col("is_mark"), col("round_no"))), lit(0))
    return state_df.groupBy("run_id").agg(watermark.alias("mark"))


def _filter_after_watermarks(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    is_processed = col("round_no").between(1, coalesce("mark", lit(0)))
    return (
        join_lookup(df, watermarks, ["run_id"], "left")
        .filter(~is_processed)
        .drop("mark")
    )


def _exclude_closed_rounds(updates: DataFrame, state_df: DataFrame) -> DataFrame:
    return join_lookup(
        _filter_after_watermarks(updates, _get_round_watermarks(state_df)),
        state_df.select(*ROUND_KEYS),
        ROUND_KEYS,
        "left_anti",
    )


def _advance_watermarks(state_df: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Advance each watermark over consecutive closed rounds, capped at ``num_rounds`` if ``runs`` is given."""
    watermarks = _get_round_watermarks(state_df)
    closed_rounds = state_df.filter(~col("is_mark"))
    rounds = closed_rounds.filter(col("round_no") > 0).select(*ROUND_KEYS)
    predecessors = rounds.withColumn("round_no", col("round_no") - 1)
    range_ends = (
        rounds.union(watermarks)
        .join(predecessors, ROUND_KEYS, "left_anti")
        .groupBy("run_id")
        .agg(F.min("round_no").alias("end"))
    )
    if runs is not None:
        ends_with_limits = range_ends.join(
            with_defaults(runs).select("run_id", "num_rounds"), "run_id", "left"
        )
        range_ends = ends_with_limits.select(
            "run_id", least("end", "num_rounds").alias("end")
        )
    new_watermarks = (
        watermarks.union(range_ends).groupBy("run_id").agg(F.max("mark").alias("mark"))
    )
    watermark_rows = new_watermarks.filter(col("mark") > 0).select(
        "run_id", "mark", lit(None), lit(True)
    )
    return _filter_after_watermarks(closed_rounds, new_watermarks).union(watermark_rows)


def _apply_rounds(
    unapplied: DataFrame, closed: DataFrame, runs: DataFrame, output: str, batch_id: int
) -> None:
    model_state = state(closed.sparkSession, output, "models").open(closed, batch_id)
    runs = runs.join(closed, "run_id", "left_semi")
    updated = get_latest_models(
        compute_trajectories(
            _restore_models(runs, model_state.rows), unapplied, plan_round_blocks(runs)
        )
    )
    model_state.replace(
        first_per_key(
            model_state.rows.unionByName(updated), ["run_id"], [desc("rounds_applied")]
        )
    )
