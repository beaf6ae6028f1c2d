"""Trimmed means and medians for in-memory matrices and DataFrame groups of any size. Both sort NaN above infinity."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
)

from partyframe.operators.joins import join_lookup
from partyframe.operators.running import (
    RANGE_COLUMN,
    with_running_aggregate,
    with_range_id,
)

# Trimming always leaves the one or two middle values, so trimming half from each end gives the median.
MEDIAN_TRIM = Fraction(1, 2)


def trimmed_mean(matrix: np.ndarray, trim_fraction: Fraction) -> np.ndarray:
    """Return each column's mean after dropping ``trim_fraction`` of its values, rounded down, from each tail."""
    trim_count = min(int(len(matrix) * trim_fraction), (len(matrix) - 1) // 2)
    return np.sort(matrix, axis=0)[trim_count : len(matrix) - trim_count].mean(axis=0)


def medians_in_place(matrix: np.ndarray) -> np.ndarray:
    """Return each column's median, consistent with :func:`trimmed_mean`. Reorders values in place to avoid a copy."""
    low = (len(matrix) - 1) // 2
    high = len(matrix) // 2
    matrix.partition([low, high], axis=0)
    return matrix[low : high + 1].mean(axis=0)


def trimmed_means(
    df: DataFrame, keys: Sequence[str], trim_fraction: Fraction
) -> DataFrame:
    """Compute the exact :func:`trimmed_mean` of ``value`` for each key as ``mean``, along with the group's ``size``.

    Values are ranked across balanced range partitions, which can split both large groups and runs of equal values.
    """
    tagged_df = df.select(*keys, "value", spark_partition_id().alias("_origin"))
    partitioned_df = with_range_id(tagged_df, tagged_df.columns)
    ones_df = partitioned_df.withColumn("one", lit(1).cast("bigint"))
    ranked_df = with_running_aggregate(
        ones_df, F.sum, "one", keys, ["value"], [col(RANGE_COLUMN)]
    )
    with_size_df = join_lookup(
        ranked_df, partitioned_df.groupBy(*keys).agg(count("*").alias("size")), keys
    )
    trim_count = expr(
        f"least(size * {trim_fraction.numerator} div {trim_fraction.denominator}, (size - 1) div 2)"
    )
    trimmed_df = with_size_df.filter(
        coalesce("before", lit(0)).between(trim_count, col("size") - 1 - trim_count)
    )
    return trimmed_df.groupBy(*keys).agg(
        avg("value").alias("mean"), F.max("size").alias("size")
    )
