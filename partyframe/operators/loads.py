"""Split a table into the incremental loads in which it arrived."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

DEFAULT_NUM_LOADS = 3


def split_into_loads(
    df: DataFrame, column: str, num_loads: int = DEFAULT_NUM_LOADS
) -> list[DataFrame]:
    """Split ``df`` into ``num_loads`` consecutive, similarly sized ranges of a non-null numeric or timestamp column.

    Rows with equal values stay together, so a load may be empty. Each load is a range filter that can be pushed down
    to Parquet scans.
    """
    if num_loads < 1:
        raise ValueError(f"there must be at least one load, not {num_loads}")
    if num_loads == 1:
        return [df]
    value = col(column)
    data_type = df.schema[column].dataType
    quantiles = percentile_approx(value, [i / num_loads for i in range(1, num_loads)])
    # Collect as strings to avoid time zone conversion of timestamps.
    quantile_strings = df.agg(quantiles.cast("array<string>")).first()[0]
    if quantile_strings is None:
        return [df.limit(0)] * num_loads
    boundaries = [lit(quantile).cast(data_type) for quantile in quantile_strings]
    middle_filters = [
        (value > low) & (value <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(condition)
        for condition in (
            value <= boundaries[0],
            *middle_filters,
            value > boundaries[-1],
        )
    ]
