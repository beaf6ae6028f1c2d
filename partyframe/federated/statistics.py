"""Per-party and global feature statistics. Input samples must be usable and have the same width."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    first,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    var_pop,
)

from partyframe.operators.aggregates import sketch_merge_group
from partyframe.operators.joins import join_lookup

PERCENTILES = (1, 25, 50, 75, 99)
# Top-level capacity of the KLL sketch. Keeps the rank error below 0.2% of the party's sample count.
SKETCH_SIZE = 1600


def compute_local_statistics(samples: DataFrame, width: int) -> DataFrame:
    """Compute feature statistics per party and ``pos``.

    Returns ``num_samples``, ``mean_value``, population ``variance``, ``min_value`` and ``max_value``.
    """

    def summarize(value: Column) -> Column:
        return struct(
            avg(value).alias("mean_value"),
            var_pop(value).alias("variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return _aggregate_per_feature(samples, ["party_id"], width, summarize).select(
        "party_id", "pos", "num_samples", "summary.*"
    )


def combine_statistics(local_stats: DataFrame) -> DataFrame:
    """Compute pooled statistics using only the output of :func:`compute_local_statistics`."""
    num_samples = col("num_samples")
    means = local_stats.groupBy("pos").agg(
        (F.sum(num_samples * col("mean_value")) / F.sum(num_samples)).alias(
            "pooled_mean"
        )
    )
    delta = col("mean_value") - col("pooled_mean")
    return (
        join_lookup(local_stats, means, ["pos"])
        .groupBy("pos")
        .agg(
            count("*").alias("num_parties"),
            F.sum(num_samples).alias("total_samples"),
            first("pooled_mean").alias("mean_value"),
            (
                F.sum(num_samples * (col("variance") + delta * delta))
                / F.sum(num_samples)
            ).alias("variance"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def estimate_feature_quantiles(
    samples: DataFrame,
    width: int,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Estimate quantiles per party, ``pos`` and ``pct``. Each ``estimate`` is a value observed in the party's data.

    Uses a randomized, mergeable KLL sketch (Karnin, Lang and Liberty, FOCS 2016), which is exact for small parties.
    """
    salted = samples.select(
        "party_id", "features", sketch_merge_group().alias("bundle")
    )
    sketches = (
        _aggregate_per_feature(
            salted,
            ["party_id", "bundle"],
            width,
            lambda value: kll_sketch_agg_double(value, sketch_size),
        )
        .groupBy("party_id", "pos")
        .agg(
            F.sum("num_samples").alias("num_samples"),
            kll_merge_agg_double("summary", sketch_size).alias("sketch"),
        )
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
        "pct", "estimate"
    )
    return sketches.select("*", by_percentile).select(
        "party_id", "pos", "pct", "num_samples", "estimate"
    )


def _aggregate_per_feature(
    samples: DataFrame,
    keys: Sequence[str],
    width: int,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate all features in one pass and explode the results, which is cheaper than exploding the samples."""
    summaries = array(*(agg_fn(get("features", pos)) for pos in range(width)))
    return (
        samples.groupBy(*keys)
        .agg(count("*").alias("num_samples"), summaries.alias("summaries"))
        .select(*keys, "num_samples", posexplode("summaries").alias("pos", "summary"))
    )
