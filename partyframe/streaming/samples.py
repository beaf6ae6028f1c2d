"""Streaming jobs that compute local gradients and predictions from samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from partyframe.federated.local import compute_local_gradients, predict
from partyframe.federated.samples import filter_usable_samples
from partyframe.streaming import sinks

PREDICTION_SCHEMA = (
    "sample_id bigint, party_id string, model_id bigint, prediction double"
)


def start_gradients(
    samples: DataFrame,
    weights: Sequence[float],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each party's gradient at ``weights``. The state is one running sum per party and feature."""
    gradients = compute_local_gradients(
        filter_usable_samples(samples, len(weights)), weights
    )
    return sinks.upsert_changes(gradients, ["party_id"], output, interval)


def read_gradients(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest gradients written by :func:`start_gradients`."""
    return sinks.read_upserted_rows(
        spark, output, "party_id string, gradient array<double>, num_samples bigint"
    )


def start_predictions(
    samples: DataFrame,
    model_id: int,
    weights: Sequence[float],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the model's prediction for each usable sample to a table."""
    predictions = predict(filter_usable_samples(samples, len(weights)), weights).select(
        "sample_id",
        "party_id",
        lit(model_id).cast("bigint").alias("model_id"),
        "prediction",
    )
    return sinks.append_rows(predictions, output, interval)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions written by :func:`start_predictions`."""
    return sinks.read_appended_rows(spark, output, PREDICTION_SCHEMA)
