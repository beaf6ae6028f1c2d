"""Run streaming jobs over folders of incoming Parquet files.

Each job processes all available files and returns its current output table. With an ``interval``, it keeps running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from partyframe.errors import EmptyInputError
from partyframe.federated.models import get_serving_model
from partyframe.federated.samples import MODEL_WIDTH
from partyframe.sources.tables import SCHEMAS, read_validated_table
from partyframe.streaming import counters as live_counters
from partyframe.streaming import rounds, samples, scores
from partyframe.streaming.replay import watch_folder


def prepare_scores(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Prepare scores as they arrive."""
    scores.start_preparation(
        watch_folder(spark, inbox, SCHEMAS["party_scores"]), output, interval
    ).awaitTermination()
    return scores.read_prepared(spark, output)


def party_statistics(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each party's score statistics."""
    stream_df = watch_folder(spark, inbox, SCHEMAS["party_scores"])
    scores.start_party_statistics(stream_df, output, interval).awaitTermination()
    return scores.read_party_statistics(spark, output)


def pass_rates(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each party's daily pass rate."""
    scores.start_pass_rates(
        watch_folder(spark, inbox, SCHEMAS["party_scores"]), output, interval
    ).awaitTermination()
    return scores.read_pass_rates(spark, output)


def answer_calls(
    spark: SparkSession,
    inbox: str,
    counters: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Process counter calls as they arrive and return the responses."""

    def read_counters() -> DataFrame:
        return read_validated_table(
            spark, counters, "counters", ["counter_id", "initial_value"]
        )

    stream_df = watch_folder(spark, inbox, SCHEMAS["counter_calls"])
    live_counters.start_counters(
        stream_df, read_counters, output, interval
    ).awaitTermination()
    return live_counters.read_responses(spark, output)


def coordinate(
    spark: SparkSession, inbox: str, runs: str, output: str, interval: str | None = None
) -> DataFrame:
    """Complete rounds as gradient updates arrive, and update each run's model."""

    def read_runs() -> DataFrame:
        return read_validated_table(spark, runs, "training_runs")

    stream_df = watch_folder(spark, inbox, SCHEMAS["gradient_updates"])
    rounds.start_models(stream_df, read_runs, output, interval).awaitTermination()
    return rounds.read_models(read_runs(), output)


def list_awaited(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """List the parties that have yet to report to the streaming coordinator writing to ``output``."""
    return rounds.read_pending_parties(
        read_validated_table(spark, runs, "training_runs", ["run_id", "roster"]), output
    )


def local_gradients(
    spark: SparkSession,
    inbox: str,
    output: str,
    weights: Sequence[float],
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each party's gradient at the given weights."""
    stream_df = watch_folder(spark, inbox, SCHEMAS["party_samples"])
    samples.start_gradients(stream_df, weights, output, interval).awaitTermination()
    return samples.read_gradients(spark, output)


def predict(
    spark: SparkSession,
    inbox: str,
    specs: str,
    output: str,
    width: int = MODEL_WIDTH,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming samples with the stored model of the given width."""
    model = get_serving_model(read_validated_table(spark, specs, "model_specs"), width)
    if model is None:
        raise EmptyInputError(f"{specs} has no usable weights of width {width}")
    stream_df = watch_folder(spark, inbox, SCHEMAS["party_samples"])
    samples.start_predictions(
        stream_df, model.model_id, model.weights, output, interval
    ).awaitTermination()
    return samples.read_predictions(spark, output)
