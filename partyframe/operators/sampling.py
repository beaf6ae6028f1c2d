"""Random sampling and random columns. Unseeded calls each pick a new seed, which is fixed in the returned DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, rand, when

from partyframe.functions.integers import exact_mean
from partyframe.functions.randomness import seed_or_random, uniform

SAMPLE_FRACTION = 0.1


def with_uniform(
    rows: DataFrame,
    key: Sequence[str] = (),
    seed: int | None = None,
    output_col: str = "draw",
) -> DataFrame:
    """Add a column of uniform random values in [0, 1).

    With a unique ``key``, seeded results are reproducible regardless of partitioning. Without one, values depend on
    row position, so duplicate rows get independent values and seeded results are reproducible on the same input files.
    """
    seed = seed_or_random(seed)
    return rows.withColumn(
        output_col, uniform(seed, *map(col, key)) if key else rand(seed)
    )


def mark_sampled(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a ``drawn`` flag that is true with probability ``fraction``. See :func:`with_uniform` for ``key``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return with_uniform(rows, key, seed, "drawn").withColumn(
        "drawn", col("drawn") < fraction
    )


def random_sample(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return mark_sampled(rows, fraction, seed, key).filter("drawn").drop("drawn")


def sampled_means(
    rows: DataFrame,
    keys: Sequence[str],
    column: str = "score",
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Estimate the mean of an integer column for each key from a random sample.

    Returns the exact non-null count, the sample size (``num_drawn``) and the sample mean (``approx_mean``).
    """
    flagged_df = mark_sampled(
        rows.select(*keys, column).filter(col(column).isNotNull()), fraction, seed
    )
    sampled_value = when(col("drawn"), col(column))
    return flagged_df.groupBy(*keys).agg(
        count("*").alias(f"num_{column}s"),
        count(sampled_value).alias("num_drawn"),
        exact_mean(sampled_value).alias("approx_mean"),
    )
