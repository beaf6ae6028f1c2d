"""Train federated models that predict sample labels."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from partyframe.errors import EmptyInputError
from partyframe.federated.coordinator import Coordinator
from partyframe.federated.fitting import FitResult, minimize, compute_prediction_errors
from partyframe.federated.local import predict
from partyframe.federated.rules import LocalRule
from partyframe.federated.samples import (
    MODEL_WIDTH,
    SAMPLE_COLUMNS,
    filter_usable_samples,
)
from partyframe.functions import vectors
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable


def run_regression(
    spark: SparkSession, samples: str, output: str, width: int = MODEL_WIDTH
) -> DataFrame:
    """Fit a least-squares regression on all labelled samples.

    Overwrites and returns the ``model`` table, where ``loss`` is half the mean squared error.
    """
    return _store_model(
        spark, _fit_least_squares(_read(spark, samples, ["label"]), width), output
    )


def run_custom(
    spark: SparkSession,
    samples: str,
    output: str,
    rule: LocalRule,
    width: int = MODEL_WIDTH,
    **options: float
) -> DataFrame:
    """Fit a model that minimizes the loss of a custom rule. ``options`` are passed to ``minimize``.

    Overwrites and returns the ``model`` table, where ``converged`` is false if the round limit was reached first.
    """
    labelled_df = filter_usable_samples(
        _read(spark, samples, ["label"]), width, labelled=True
    )
    return _store_model(
        spark,
        minimize(
            Coordinator.for_rule(labelled_df, rule, labelled=True), width, **options
        ),
        output,
    )


def run_holdout(
    spark: SparkSession,
    samples: str,
    output: str,
    cutoff: str,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Train on the samples collected before ``cutoff`` and predict on the rest.

    Samples with a null timestamp go to the training set. If no training sample has a label, the weights stay at zero.
    Overwrites the ``model``, ``predictions`` and per-party ``errors`` tables. Returns ``predictions``, which is
    computed from the stored model.
    """
    samples_df = _read(spark, samples, ["label", "collected_at"])
    is_holdout = col("collected_at") >= lit(cutoff).cast("timestamp_ntz")
    try:
        fit = _fit_least_squares(
            samples_df.filter(col("collected_at").isNull() | ~is_holdout), width
        )
    except EmptyInputError:
        fit = FitResult(np.zeros(width), losses=[], total_samples=0, converged=True)
    weights = _store_model(spark, fit, output).first().weights

    scored_df = predict(
        filter_usable_samples(samples_df.filter(is_holdout), width), weights
    )
    predictions_df = StoredTable(spark, output, "predictions").replace(
        scored_df.select("sample_id", "party_id", "prediction", "label")
    )
    StoredTable(spark, output, "errors").replace(
        compute_prediction_errors(predictions_df)
    )
    return predictions_df


def _read(spark: SparkSession, samples: str, extra_columns: Sequence[str]) -> DataFrame:
    return read_validated_table(
        spark, samples, "party_samples", [*SAMPLE_COLUMNS, *extra_columns]
    )


def _fit_least_squares(samples: DataFrame, width: int) -> FitResult:
    labelled_df = filter_usable_samples(samples, width, labelled=True)
    return minimize(
        Coordinator.for_least_squares(labelled_df, width, labelled=True), width
    )


def _store_model(spark: SparkSession, fit: FitResult, output: str) -> DataFrame:
    losses = vectors.literal(fit.losses)
    model_df = spark.range(1, numPartitions=1).select(
        vectors.literal(fit.weights).alias("weights"),
        lit(fit.total_samples).cast("bigint").alias("total_samples"),
        try_element_at(losses, lit(-1)).alias("loss"),
        losses.alias("loss_by_round"),
        lit(fit.converged).alias("converged"),
    )
    return StoredTable(spark, output, "model").replace(model_df)
