"""Joins and unions over the parties' tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

MAX_RESTRICTING_KEYS = 500_000


def join_registry(
    rows: DataFrame, parties: DataFrame, party: str = "party", how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the party registry. Spark broadcasts a small registry and otherwise splits skewed partitions."""
    return rows.join(parties.withColumnRenamed("party_id", party), party, how)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row per key, using null-safe equality.

    AQE skew join optimization applies only if both sides are shuffled solely for the join. A plain equi-join shares
    its partitioning with an upstream or downstream aggregation, which disables the optimization. Null-safe join keys
    are hashed differently, which keeps it enabled. A small lookup table is still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_history(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join an incremental load to the history of earlier loads, on keys that are unique on both sides.

    Forces a sort-merge join: the history keeps growing, and its IDs compress so well that Spark would underestimate
    its size and broadcast it.
    """
    return rows.join(history_df.hint("merge"), list(keys), how)


def filter_by_keys(history_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large ``history_df`` on all columns of ``keys``, which must not contain nulls.

    Min/max key filters are pushed down to the scan to skip files and row groups. Up to ``MAX_RESTRICTING_KEYS``
    distinct keys are broadcast, so unmatched history rows are never shuffled. Larger key sets use a shuffle join.
    """
    distinct_keys_df = keys.distinct()
    collected_keys = distinct_keys_df.limit(MAX_RESTRICTING_KEYS + 1).toArrow()
    if collected_keys.num_rows <= MAX_RESTRICTING_KEYS:
        key_bounds = [pc.min_max(column).as_py() for column in collected_keys.columns]
        distinct_keys_df = broadcast(
            keys.sparkSession.createDataFrame(collected_keys, distinct_keys_df.schema)
        )
    else:
        key_bounds = keys.agg(
            *(
                struct(F.min(c).alias("min"), F.max(c).alias("max"))
                for c in keys.columns
            )
        ).first()
    for name, bounds in zip(keys.columns, key_bounds):
        history_df = history_df.filter(col(name).between(bounds["min"], bounds["max"]))
    return history_df.join(distinct_keys_df, keys.columns, "left_semi").select(
        *history_df.columns
    )


def concat(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    if not tables:
        raise ValueError("there are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def concat_tagged(tables: Mapping[str, DataFrame], tag: str = "party") -> DataFrame:
    """Union tables with :func:`concat`, recording each row's source table name in the ``tag`` column."""
    return concat(
        [df.drop(tag).select(lit(name).alias(tag), "*") for name, df in tables.items()]
    )
