"""Compute predictions and gradients at fixed weights in a single JVM-only pass over usable samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, posexplode, try_divide, when

from partyframe.functions import randomness, vectors
from partyframe.operators.sampling import SAMPLE_FRACTION, mark_sampled


def predict(
    samples: DataFrame,
    weights: Sequence[float],
    noise_std: float = 0.0,
    seed: int | None = None,
) -> DataFrame:
    """Add ``prediction``, the dot product of features and weights plus Gaussian noise. Supports streaming input."""
    prediction = vectors.dot_constant(col("features"), weights)
    if noise_std:
        prediction += (
            randomness.normal(
                randomness.seed_or_random(seed), col("party_id"), col("sample_id")
            )
            * noise_std
        )
    return samples.withColumn("prediction", prediction)


def compute_local_gradients(
    samples: DataFrame,
    weights: Sequence[float],
    noise_std: float = 0.0,
    seed: int | None = None,
) -> DataFrame:
    """Return each party's ``gradient`` (mean of features times prediction) and ``num_samples``.

    Supports streaming input.
    """
    sums = (
        predict(samples, weights, noise_std, seed)
        .groupBy("party_id")
        .agg(
            vectors.weighted_sum(
                col("features"), col("prediction"), len(weights)
            ).alias("gradient"),
            count("*").alias("num_samples"),
        )
    )
    return sums.withColumn(
        "gradient", vectors.divide(col("gradient"), col("num_samples"))
    )


def estimate_gradient(
    samples: DataFrame,
    weights: Sequence[float],
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Estimate the global gradient from a random ``fraction`` of the samples, returning one row per ``pos``.

    ``approx_gradient`` is null if no rows were sampled. Empty input produces an empty result.
    """
    predictions = predict(
        mark_sampled(samples, fraction, seed, key=["sample_id"]), weights
    )
    sampled_prediction = when(col("drawn"), col("prediction")).otherwise(0.0)
    totals = predictions.agg(
        count("*").alias("total_samples"),
        count_if("drawn").alias("num_drawn"),
        vectors.weighted_sum(col("features"), sampled_prediction, len(weights)).alias(
            "sums"
        ),
    )
    return (
        totals.filter(col("total_samples") > 0)
        .select("*", posexplode("sums").alias("pos", "sum"))
        .select(
            "pos",
            "total_samples",
            "num_drawn",
            try_divide("sum", "num_drawn").alias("approx_gradient"),
        )
    )
