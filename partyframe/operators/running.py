"""Per-key running aggregates that distribute hot keys across tasks.

A plain window sends all rows for a key to one task. Here each key's rows are split into consecutive blocks. The block
totals are accumulated first, and each block then runs its own window, seeded with the total of the preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from partyframe.session import parallelism
from partyframe.storage.workspace import checkpoint

Aggregate = Callable[[str], Column]

RANGE_COLUMN = "_range"
# Right-shifting a unique 64-bit position by these amounts gives nested blocks, from coarse to fine. This limits each
# window partition to 2**16 rows or block totals, however the positions are distributed.
_POSITION_SHIFTS = (48, 32, 16)
# The window hash-partitions the blocks, which balances the load only if there are several blocks per task.
_RANGES_PER_TASK = 4


def position_blocks(position_col: str) -> list[Column]:
    """Return nested block IDs for rows ordered by an integer column that is unique within each key."""
    return [
        shiftright(col(position_col).cast("bigint"), shift)
        for shift in _POSITION_SHIFTS
    ]


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``RANGE_COLUMN``, giving balanced blocks for any ordering.

    Spark picks the range boundaries from a random sample, so the result is checkpointed to ensure that all readers
    and retried tasks see the same boundaries.
    """
    partitioned_df = df.repartitionByRange(
        _RANGES_PER_TASK * parallelism(df.sparkSession), *order_by
    )
    return checkpoint(partitioned_df.withColumn(RANGE_COLUMN, spark_partition_id()))


def with_running_aggregate(
    df: DataFrame,
    agg_func: Aggregate,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the aggregate of ``value_col`` over the key's initial value and preceding rows (null if none).

    Args:
        agg_func: An aggregate function that can be reapplied to its partial results, such as ``F.sum`` or ``F.max``.
        order_by: Columns that order the rows of a key without ties.
        blocks: Block IDs that are non-decreasing along ``order_by``, from coarse to fine: :func:`position_blocks`, or
            the ``RANGE_COLUMN`` added by :func:`with_range_id`.
        initial_df: At most one row per key, with ``keys`` and the key's initial value in ``value_col``.
    """
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    with_blocks_df = df.withColumns(dict(zip(block_cols, blocks)))
    return _with_running_aggregate(
        with_blocks_df, agg_func, value_col, keys, order_by, block_cols, initial_df
    ).drop(*block_cols)


def _with_running_aggregate(
    df: DataFrame,
    agg_func: Aggregate,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_cols: Sequence[str],
    initial_df: DataFrame | None,
) -> DataFrame:
    if block_cols:
        totals_df = df.groupBy(*keys, *block_cols).agg(
            agg_func(value_col).alias(value_col)
        )
        running_totals_df = _with_running_aggregate(
            totals_df,
            agg_func,
            value_col,
            keys,
            block_cols[-1:],
            block_cols[:-1],
            initial_df,
        )
        initial_df = running_totals_df.select(
            *keys, *block_cols, col("before").alias(value_col)
        )

    # Prepend each block's initial value as an extra row to avoid a join.
    df = df.withColumn("_is_row", lit(True))
    if initial_df is not None:
        df = df.unionByName(
            initial_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
    window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("before", agg_func(value_col).over(window))
        .filter("_is_row")
        .drop("_is_row")
    )
