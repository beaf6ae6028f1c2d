"""Data skew handling: detect hot keys so that only their rows incur the cost of being spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from partyframe.operators.joins import join_lookup

# Keys with more rows than this are split across multiple tasks.
HOT_KEY_THRESHOLD = 50_000
MAX_BROADCAST_KEYS = 100_000


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int = HOT_KEY_THRESHOLD,
    size: Column | None = None,
) -> DataFrame | None:
    """Return the keys whose row count (or total ``size``, if given) exceeds ``limit``, or ``None`` if there are none.

    ``_pieces`` is the number of buckets each key needs to stay within the limit. Detection takes one aggregation.
    Up to ``MAX_BROADCAST_KEYS`` keys are collected and broadcast; a larger result stays distributed.
    """
    key_size = count("*") if size is None else F.sum(size)
    hot = (
        rows.groupBy(*keys)
        .agg(ceil(key_size / limit).alias("_pieces"))
        .filter(col("_pieces") > 1)
    )
    collected = hot.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_KEYS:
        return hot
    return (
        broadcast(rows.sparkSession.createDataFrame(collected, hot.schema))
        if collected.num_rows
        else None
    )


def split_by_hot_keys(rows: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (regular rows, hot-key rows), given the output of :func:`find_hot_keys`."""
    keys = hot.drop("_pieces").columns
    return join_lookup(rows, hot, keys, "left_anti"), join_lookup(
        rows, hot, keys, "left_semi"
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Run an inner ``join_lookup`` with hot keys salted.

    Use this when rows are so expensive to process that skew matters well below AQE's skew join threshold. Hot-key rows
    are salted by a hash of the ``spread_by`` column, and the matching lookup row is replicated for each salt value.
    """
    hot = find_hot_keys(rows, keys, limit)
    if hot is None:
        return join_lookup(rows, lookup, keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(df, hot, keys, "left")
            .fillna(1, ["_pieces"])
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_rows = add_salt(rows, pmod(F.hash(spread_by), col("_pieces")))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("_pieces") - 1)))
    return join_lookup(salted_rows, replicated_lookup, [*keys, "_salt"]).drop("_salt")
