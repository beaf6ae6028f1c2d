"""Score preparation: scaling, derived features and high-score filtering."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    try_multiply,
)

from partyframe.functions.integers import INT64_MAX, exact_mean, exact_sum
from partyframe.operators.joins import join_registry

# Default scale factor and inclusive thresholds for passing and high scores.
SCALE_FACTOR = 2
PASS_MARK = 60
HIGH_SCORE = 80

SCORE_COLUMNS = ["row_id", "party", "name", "score"]


def ranking_order() -> list[Column]:
    """Return the sort order for rankings: score descending, nulls last, with ties broken by arrival order."""
    return [desc_nulls_last("score"), asc("row_id")]


def scale_column(
    df: DataFrame, column: str = "score", factor: int = SCALE_FACTOR
) -> DataFrame:
    """Multiply ``column`` by ``factor``, replacing its values. Products that overflow become null."""
    return df.withColumn(column, try_multiply(col(column), lit(factor)))


def add_features(
    df: DataFrame,
    column: str = "score",
    pass_mark: int = PASS_MARK,
    flag_type: str = "tinyint",
) -> DataFrame:
    """Add the column's square (null on overflow) and a ``passed`` flag, as ``tinyint`` or ``boolean``."""
    score = col(column)
    return df.withColumns(
        {
            f"{column}_squared": try_multiply(score, score),
            "passed": (score >= pass_mark).cast(flag_type),
        }
    )


def prepare_scores(
    df: DataFrame,
    factor: int = SCALE_FACTOR,
    pass_mark: int = PASS_MARK,
    minimum: int = HIGH_SCORE,
) -> DataFrame:
    """Scale ``score``, derive features from it, and keep rows whose scaled score is at least ``minimum``.

    Null scores and rows matched by :func:`find_overflowing_scores` are dropped. The filter is a range over raw scores
    because that can be pushed down to the Parquet scan, unlike a predicate on a product. Supports streaming input.
    """
    max_raw_score = _max_safe_raw_score(factor)
    min_raw_score = max(-(-minimum // factor), -max_raw_score)
    filtered_df = df.filter(col("score").between(min_raw_score, max_raw_score))
    return add_features(scale_column(filtered_df, factor=factor), pass_mark=pass_mark)


def find_overflowing_scores(df: DataFrame, factor: int = SCALE_FACTOR) -> DataFrame:
    """Return rows that cannot be prepared because the square of their scaled score overflows a 64-bit integer."""
    max_raw_score = _max_safe_raw_score(factor)
    return df.filter(~col("score").between(-max_raw_score, max_raw_score))


def daily_pass_rates(scores: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Compute score count, pass count and pass rate per party and ``scored_at`` date. Supports streaming input."""
    counts = (
        scores.filter(col("score").isNotNull() & col("scored_at").isNotNull())
        .groupBy("party", col("scored_at").cast("date").alias("score_date"))
        .agg(
            count("*").alias("num_scores"),
            count_if(col("score") >= pass_mark).alias("num_passed"),
        )
    )
    return counts.withColumn("pass_rate", col("num_passed") / col("num_scores"))


def sector_statistics(
    scores: DataFrame, parties: DataFrame, pass_mark: int = PASS_MARK
) -> DataFrame:
    """Compute each sector's pass rate and its size-weighted and unweighted averages of party mean scores.

    Scores are pre-aggregated to one row per party before the registry join.
    """
    score = col("score")
    party_stats = (
        scores.filter(score.isNotNull())
        .groupBy("party")
        .agg(
            count(score).alias("size"),
            exact_sum(score).alias("total"),
            exact_mean(score).alias("mean"),
            count_if(score >= pass_mark).alias("passes"),
        )
    )
    return (
        join_registry(party_stats, parties)
        .groupBy("sector")
        .agg(
            count("*").alias("num_parties"),
            F.sum("size").alias("num_scores"),
            (F.sum("total").cast("double") / F.sum("size")).alias("weighted_mean"),
            avg("mean").alias("plain_mean"),
            (F.sum("passes") / F.sum("size")).alias("pass_rate"),
        )
    )


def _max_safe_raw_score(factor: int) -> int:
    if factor < 1:
        raise ValueError(f"the scale factor must be a positive integer, not {factor}")
    return math.isqrt(INT64_MAX) // factor
