"""Validate, deduplicate and aggregate rounds that require an update from every party on the run's roster.

An update is *valid* if its run is known, its party is on that run's roster, its ``num_samples`` is positive and its
gradient has exactly ``dim`` elements, all finite. Valid updates are *deduplicated* by keeping the lowest ``update_id``
per party and round. A round is *complete* when every party on the roster has a valid update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from partyframe.federated.averaging import ROUND_KEYS, explode_gradients, mean_value
from partyframe.federated.descent import FIXED_ROUNDS
from partyframe.functions import vectors
from partyframe.functions.integers import exact_sum, narrow
from partyframe.operators.joins import join_lookup
from partyframe.operators.ordering import first_per_key
from partyframe.session import parallelism

_ROUNDS_PER_CHUNK = 1 << 16


def filter_valid_updates(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the valid updates, adding the roster size as ``expected_parties``."""
    joined = join_lookup(updates, _explode_roster_entries(runs), ["run_id", "party_id"])
    return joined.filter(_validation_error().isNull()).select(
        *updates.columns, "expected_parties"
    )


def get_rejected_updates(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the invalid updates, with the first failed check as ``reason``."""
    return explain_rejections(_validate_updates(updates, runs), runs)


def validate_and_deduplicate(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return deduplicated valid updates and all invalid updates in one pass. ``flaw`` is null for valid rows only."""
    validated = _validate_updates(updates, runs).withColumn(
        "_flawed_id", when(col("flaw").isNotNull(), col("update_id"))
    )
    return first_per_key(
        validated, [*ROUND_KEYS, "party_id", "_flawed_id"], ["update_id"]
    ).drop("_flawed_id")


def explain_rejections(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`validate_and_deduplicate` in the format of :func:`get_rejected_updates`."""
    known_runs = runs.select("run_id", lit(True).alias("_is_known"))
    invalid_updates = join_lookup(
        validated.filter(col("flaw").isNotNull()), known_runs, ["run_id"], "left"
    )
    reason = when(col("_is_known"), col("flaw")).otherwise("unknown_run")
    return invalid_updates.withColumn("reason", reason).drop(
        "flaw", "expected_parties", "_is_known"
    )


def deduplicate_updates(valid_updates: DataFrame) -> DataFrame:
    """Drop retries from the output of :func:`filter_valid_updates`, keeping the first update per party and round."""
    return first_per_key(valid_updates, [*ROUND_KEYS, "party_id"], ["update_id"])


def aggregate_complete_rounds(deduplicated: DataFrame) -> DataFrame:
    """Compute each complete round's sample-weighted ``gradient`` from the output of :func:`deduplicate_updates`.

    Each row also includes ``num_parties``, ``total_samples`` (null on 64-bit overflow), ``closing_update_id``
    and a ``fingerprint`` that changes with the set of contributing updates.
    """
    samples_at_first_pos = when(coalesce("pos", lit(0)) == 0, col("num_samples"))
    # The roster size bounds a round's deduplicated updates, so one shuffle by round can serve both aggregations.
    per_position = (
        explode_gradients(deduplicated.repartition(*ROUND_KEYS))
        .groupBy(*ROUND_KEYS, "expected_parties", "pos")
        .agg(
            mean_value(col("num_samples")).alias("mean"),
            count("*").alias("num_parties"),
            narrow(exact_sum(samples_at_first_pos)).alias("total_samples"),
            F.max("update_id").alias("closing_update_id"),
            bit_xor(xxhash64("update_id")).alias("fingerprint"),
        )
        .filter(col("num_parties") == col("expected_parties"))
    )
    summary_cols = ["num_parties", "total_samples", "closing_update_id", "fingerprint"]
    return per_position.groupBy(*ROUND_KEYS).agg(
        vectors.collect_vector(col("pos"), col("mean")).alias("gradient"),
        *(F.max(name).alias(name) for name in summary_cols),
    )


def audit_rounds(
    deduplicated: DataFrame, runs: DataFrame, unplanned: bool = False
) -> DataFrame:
    """Summarize reported and missing parties per planned round. ``unplanned`` adds any other rounds with updates.

    ``completed_at`` is the latest ``received_at`` of a round's deduplicated updates, or null if it is incomplete.
    """
    reports = deduplicated.groupBy(*ROUND_KEYS).agg(
        collect_list("party_id").alias("reported"),
        F.max("received_at").alias("last_received_at"),
    )
    rounds = _explode_planned_rounds(runs).join(
        reports, ROUND_KEYS, "full" if unplanned else "left"
    )

    reported = coalesce("reported", array())
    missing = sort_array(array_except("parties", reported))
    return join_lookup(
        rounds,
        runs.select("run_id", _distinct_roster_parties().alias("parties")),
        ["run_id"],
    ).select(
        *ROUND_KEYS,
        size("parties").cast("bigint").alias("expected_parties"),
        size(reported).cast("bigint").alias("reported_parties"),
        missing.alias("missing_parties"),
        when(size(missing) == 0, col("last_received_at")).alias("completed_at"),
    )


def find_missing_parties(deduplicated: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a row per started round and missing ``party_id``, with ``reported_parties`` and ``opening_update_id``."""
    started_rounds = deduplicated.groupBy(*ROUND_KEYS).agg(
        count("*").alias("reported_parties"),
        F.min("update_id").alias("opening_update_id"),
    )
    joined = join_lookup(
        started_rounds,
        runs.select("run_id", _distinct_roster_parties().alias("parties")),
        ["run_id"],
    )
    expected = joined.withColumn("party_id", explode("parties")).drop("parties")
    return expected.join(
        deduplicated.select(*ROUND_KEYS, "party_id"),
        [*ROUND_KEYS, "party_id"],
        "left_anti",
    )


def _explode_planned_rounds(runs: DataFrame) -> DataFrame:
    """Generate one row per run and planned round. Long runs are split into chunks and expanded in parallel."""
    first = col("first")
    last = coalesce("num_rounds", lit(FIXED_ROUNDS.rounds))
    chunks = runs.filter(last > 0).withColumn(
        "first", explode(sequence(lit(1), last, lit(_ROUNDS_PER_CHUNK)))
    )
    round_numbers = sequence(
        first, first + least(last - first, lit(_ROUNDS_PER_CHUNK - 1))
    )
    repartitioned = chunks.repartition(
        parallelism(runs.sparkSession), "run_id", "first"
    )
    return repartitioned.select("run_id", explode(round_numbers).alias("round_no"))


def _validate_updates(updates: DataFrame, runs: DataFrame) -> DataFrame:
    joined = join_lookup(
        updates, _explode_roster_entries(runs), ["run_id", "party_id"], "left"
    )
    return joined.select(
        *updates.columns, "expected_parties", _validation_error().alias("flaw")
    )


def _distinct_roster_parties() -> Column:
    return array_distinct(array_compact(coalesce("roster", array())))


def _explode_roster_entries(runs: DataFrame) -> DataFrame:
    rosters = runs.withColumn("parties", _distinct_roster_parties()).withColumn(
        "expected_parties", size("parties")
    )
    return rosters.select(
        "run_id", explode("parties").alias("party_id"), "dim", "expected_parties"
    )


def _validation_error() -> Column:
    """Return the first validation error for an update joined to its roster entry, or null if it is valid."""
    gradient = col("gradient")
    return (
        when(col("expected_parties").isNull(), "not_on_roster")
        .when(coalesce("num_samples", lit(0)) <= 0, "no_samples")
        .when(~array_size(gradient).eqNullSafe(col("dim")), "wrong_width")
        .when(~vectors.all_finite(gradient), "not_finite")
    )
