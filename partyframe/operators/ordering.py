"""Sorting and top-k selection, globally or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

Order = Sequence[Column | str]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the whole table.

    The input partition ID is used as a tiebreaker, so range partitioning can split a large group of duplicates
    instead of sending it to a single task.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in ``place``. Each task keeps only its top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, place: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered from 1 in the ``place`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) Spark applies the limit before the shuffle
    as well, so a hot key shuffles at most ``k`` rows from each input partition.
    """
    ranked_df = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(place) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key. Used to deduplicate retries, and scales to any number of duplicates."""
    return top_k_per_key(df, keys, order_by, 1, place="_place").drop("_place")
