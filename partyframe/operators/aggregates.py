"""Grouped aggregations. All use partial aggregation before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from partyframe.functions.integers import exact_mean, exact_sum, narrow

# 2**14 registers give a relative standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14
TASKS_PER_MERGE_GROUP = 512


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "score",
    statistics: Sequence[str] = ("count", "mean", "max", "min"),
) -> DataFrame:
    """Compute several statistics of a column in one pass, per key or over the whole table if ``keys`` is empty.

    For ``column="score"`` the output columns are ``num_rows`` (``rows``), ``num_scores`` (``count``),
    ``total_score`` (``sum``), ``mean_score``, ``max_score`` and ``min_score``. All but ``rows`` ignore nulls. Integers
    are summed exactly, and a total that overflows 64 bits is null. Also supports streaming DataFrames.
    """
    value = col(column)
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    agg_builders = {
        "rows": lambda: count("*").alias("num_rows"),
        "count": lambda: count(value).alias(f"num_{column}s"),
        "sum": lambda: (
            narrow(exact_sum(value)) if is_integral else F.sum(value)
        ).alias(f"total_{column}"),
        "mean": lambda: (exact_mean(value) if is_integral else avg(value)).alias(
            f"mean_{column}"
        ),
        "max": lambda: F.max(value).alias(f"max_{column}"),
        "min": lambda: F.min(value).alias(f"min_{column}"),
    }
    if unknown := [name for name in statistics if name not in agg_builders]:
        raise ValueError(
            f"unknown statistics {unknown}; choose from {list(agg_builders)}"
        )
    return df.groupBy(*keys).agg(*(agg_builders[name]() for name in statistics))


def unique_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, including null. They are not collected, as the cardinality is unbounded."""
    return df.select(column).distinct()


def sketch_merge_group() -> Column:
    """Return an extra grouping key for the first stage of a two-stage sketch merge.

    Every task that reads a key's rows emits a sketch of several kilobytes. With a million tasks, merging them all in a
    single reducer would be the job's bottleneck.
    """
    return floor(spark_partition_id() / TASKS_PER_MERGE_GROUP)


def build_hll_sketches(
    df: DataFrame, key: str, column: str, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute ``num_rows`` and a HyperLogLog ``sketch`` of the column's non-null values for each key."""
    # Hash the values first, because the sketch would ignore empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return (
        df.select(key, sketch_merge_group().alias("bundle"), hashed.alias("hashed"))
        .groupBy(key, "bundle")
        .agg(
            count("*").alias("num_rows"),
            hll_sketch_agg("hashed", precision).alias("sketch"),
        )
        .groupBy(key)
        .agg(
            F.sum("num_rows").alias("num_rows"), hll_union_agg("sketch").alias("sketch")
        )
    )


def estimate_distinct(sketches_df: DataFrame, key: str) -> DataFrame:
    """Compute the distinct count ``estimate`` per key and overall from the output of :func:`build_hll_sketches`.

    ``scope`` is the key column's name in per-key rows and ``all`` in the overall row, which exists even for empty input.
    """
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch")).alias("estimate")
    overall_df = sketches_df.agg(
        coalesce(F.sum("num_rows"), lit(0)).alias("num_rows"),
        hll_union_agg("sketch", True).alias("sketch"),
    )
    return sketches_df.select(
        lit(key).alias("scope"), key, "num_rows", estimate
    ).unionByName(
        overall_df.select(lit("all").alias("scope"), "num_rows", estimate),
        allowMissingColumns=True,
    )
