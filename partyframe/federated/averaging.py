"""Per-round aggregation of logged gradient updates, without checking roster membership.

An update is usable if its gradient is non-empty and finite and, where sample counts are needed, ``num_samples`` is
positive. All usable updates are included; retries are not deduplicated. No average is produced for a round whose usable
gradients differ in length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    greatest,
    least,
    min_by,
    posexplode_outer,
    sqrt,
    try_divide,
    when,
)

from partyframe.errors import EmptyInputError
from partyframe.functions import vectors
from partyframe.functions.integers import exact_sum, narrow
from partyframe.operators.joins import join_lookup
from partyframe.operators.skew import join_salted

ROUND_KEYS = ["run_id", "round_no"]
# Distances below this fraction of the average's norm are treated as rounding error and reported as 0.
RELATIVE_TOLERANCE = 1e-8


def filter_usable_updates(updates: DataFrame, need_size: bool = True) -> DataFrame:
    """Keep updates with a non-empty, finite gradient and, if ``need_size`` is set, a positive ``num_samples``."""
    valid_updates = updates.filter(vectors.is_usable(col("gradient")))
    return valid_updates.filter(col("num_samples") > 0) if need_size else valid_updates


def get_round_shapes(valid_updates: DataFrame) -> DataFrame:
    """Return ``num_updates`` and the gradients' ``min_length`` and ``max_length`` for each round."""
    length = array_size("gradient")
    return valid_updates.groupBy(*ROUND_KEYS).agg(
        count("*").alias("num_updates"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def ragged_rounds(updates: DataFrame) -> DataFrame:
    """The :func:`round_shapes` of the rounds that have no weighted average because their gradients differ in length."""
    return get_round_shapes(filter_usable_updates(updates)).filter(
        col("min_length") < col("max_length")
    )


def explode_gradients(updates: DataFrame) -> DataFrame:
    """Explode each gradient into ``pos`` and ``value`` rows. An empty gradient yields one row with both null."""
    return updates.select("*", posexplode_outer("gradient").alias("pos", "value")).drop(
        "gradient"
    )


def mean_value(weight: Column | None = None) -> Column:
    """Build an aggregate expression for the optionally weighted mean over :func:`explode_gradients` output.

    The mean is clamped to the input range so that a single update, or identical updates, incur no rounding error.
    """
    value = col("value")
    mean = (
        avg(value)
        if weight is None
        else F.sum(value * weight) / F.sum(weight.cast("double"))
    )
    return least(greatest(mean, F.min(value)), F.max(value))


def weighted_mean(updates: DataFrame) -> DataFrame:
    """Return the sample-weighted mean ``gradient`` and ``num_updates`` per round and ``pos``. Raise on empty input."""
    if updates.isEmpty():
        raise EmptyInputError("there are no gradient updates to average")
    return _compute_element_means(
        filter_usable_updates(updates), {"gradient": mean_value(col("num_samples"))}
    )


def plain_mean(updates: DataFrame) -> DataFrame:
    """Return the unweighted mean ``gradient`` and ``num_updates`` per round and ``pos``."""
    return _compute_element_means(
        filter_usable_updates(updates, need_size=False), {"gradient": mean_value()}
    )


def compare_averaging_strategies(updates: DataFrame) -> DataFrame:
    """Return the norms of the weighted and unweighted averages, and the ``distance`` between the averages, by round."""
    mean_exprs = {"weighted": mean_value(col("num_samples")), "plain": mean_value()}
    weighted = col("weighted")
    unweighted = col("plain")
    norms = (
        _compute_element_means(filter_usable_updates(updates), mean_exprs)
        .groupBy(*ROUND_KEYS, "num_updates")
        .agg(
            sqrt(F.sum(weighted * weighted)).alias("weighted_norm"),
            sqrt(F.sum(unweighted * unweighted)).alias("plain_norm"),
            sqrt(F.sum((weighted - unweighted) * (weighted - unweighted))).alias(
                "distance"
            ),
        )
    )
    return norms.withColumn(
        "distance", _zero_if_negligible(col("distance"), col("weighted_norm"))
    )


def add_divergence_metrics(updates: DataFrame) -> DataFrame:
    """Add each usable update's ``distance`` and ``cosine`` similarity to its round's weighted average."""
    gradient = col("gradient")
    average = col("average")
    averages = (
        _compute_element_means(
            filter_usable_updates(updates), {"mean": mean_value(col("num_samples"))}
        )
        .groupBy(*ROUND_KEYS)
        .agg(vectors.collect_vector(col("pos"), col("mean")).alias("average"))
        .withColumn("average_norm", vectors.norm(average))
    )
    joined = filter_usable_updates(
        join_salted(updates, averages, ROUND_KEYS, spread_by="update_id")
    )
    return joined.withColumn("distance", vectors.distance(gradient, average)).select(
        *updates.columns,
        _zero_if_negligible(col("distance"), col("average_norm")).alias("distance"),
        try_divide(
            vectors.dot(gradient, average), vectors.norm(gradient) * col("average_norm")
        ).alias("cosine"),
    )


def compute_party_shares(updates: DataFrame) -> DataFrame:
    """Compute each party's ``share`` of a round's samples, using its first update with a positive sample count."""
    eligible = updates.filter(col("party_id").isNotNull() & (col("num_samples") > 0))
    counts = eligible.groupBy(*ROUND_KEYS, "party_id").agg(
        min_by("num_samples", "update_id").alias("num_samples")
    )
    totals = counts.groupBy(*ROUND_KEYS).agg(
        exact_sum(col("num_samples")).alias("total")
    )
    return join_lookup(counts, totals, ROUND_KEYS).select(
        *counts.columns,
        narrow(col("total")).alias("total_samples"),
        (col("num_samples") / col("total").cast("double")).alias("share"),
    )


def _compute_element_means(
    valid_updates: DataFrame, mean_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute element-wise means per round, dropping rounds with mismatched gradient lengths.

    Elements are aggregated map-side first, so the window sees one row per position rather than per update.
    """
    per_position = (
        explode_gradients(valid_updates)
        .groupBy(*ROUND_KEYS, "pos")
        .agg(
            *(expr.alias(name) for name, expr in mean_exprs.items()),
            count("*").alias("num_updates"),
        )
    )
    round_window = Window.partitionBy(*ROUND_KEYS)
    lengths_match = F.min("num_updates").over(round_window) == F.max(
        "num_updates"
    ).over(round_window)
    return (
        per_position.withColumn("_is_even", lengths_match)
        .filter("_is_even")
        .drop("_is_even")
    )


def _zero_if_negligible(distance: Column, norm: Column) -> Column:
    return when(distance < norm * RELATIVE_TOLERANCE, 0.0).otherwise(distance)
