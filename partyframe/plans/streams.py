"""Queries that replay an input table through a streaming job and return the job's final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from partyframe.federated.averaging import ROUND_KEYS
from partyframe.federated.models import get_serving_model
from partyframe.federated.samples import MODEL_WIDTH, SAMPLE_COLUMNS
from partyframe.operators.scores import SCORE_COLUMNS
from partyframe.plans.shared import WARM_START_WEIGHTS, explode_vector
from partyframe.sources.local import empty_frame
from partyframe.sources.tables import load_table
from partyframe.storage.workspace import create_working_folder
from partyframe.streaming import counters, rounds, samples, scores
from partyframe.streaming.replay import replay_in_order, replay_table


def stream_score_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming score preparation job and return the prepared scores."""
    output_dir = create_working_folder(spark, "prepared-stream")
    scores.start_preparation(
        replay_table(spark, data_dir, "party_scores", SCORE_COLUMNS), output_dir
    ).awaitTermination()
    return scores.read_prepared(spark, output_dir)


def stream_party_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics per party, deduplicating redelivered rows."""
    output_dir = create_working_folder(spark, "party-statistics")
    stream = replay_table(spark, data_dir, "party_scores", ["row_id", "party", "score"])
    scores.start_party_statistics(stream, output_dir).awaitTermination()
    return scores.read_party_statistics(spark, output_dir)


def stream_daily_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pass rates per party by event time, so late rows count toward the day they were scored."""
    output_dir = create_working_folder(spark, "pass-rates")
    scores_df = load_table(spark, data_dir, "party_scores").select(
        "party", "score", "scored_at", "received_at"
    )
    replay_in_order(
        scores_df,
        "received_at",
        lambda stream: scores.start_pass_rates(stream, output_dir),
    )
    return scores.read_pass_rates(spark, output_dir)


def stream_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming counter's response to each call."""
    output_dir = create_working_folder(spark, "live-counters")
    load_counters = partial(load_table, spark, data_dir, "counters")
    calls_df = load_table(spark, data_dir, "counter_calls")
    replay_in_order(
        calls_df,
        "received_at",
        lambda stream: counters.start_counters(stream, load_counters, output_dir),
    )
    return counters.read_responses(spark, output_dir)


def stream_round_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted mean gradient of each round completed by the streaming coordinator."""
    output_dir = create_working_folder(spark, "live-rounds")
    load_runs = partial(load_table, spark, data_dir, "training_runs")
    replay_in_order(
        _updates(spark, data_dir),
        "update_id",
        lambda stream: rounds.start_rounds(stream, load_runs, output_dir),
    )
    finished_rounds_df = rounds.read_finished_rounds(spark, output_dir).select(
        *ROUND_KEYS, "gradient", "num_parties", "closing_update_id"
    )
    return explode_vector(finished_rounds_df, "gradient")


def stream_awaited_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending parties for each open round, read from the streaming coordinator's state."""
    output_dir = create_working_folder(spark, "open-rounds")
    load_runs = partial(load_table, spark, data_dir, "training_runs")
    replay_in_order(
        _updates(spark, data_dir),
        "update_id",
        lambda stream: rounds.start_rounds(stream, load_runs, output_dir),
    )
    return rounds.read_pending_parties(load_runs(), output_dir)


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's model after the streaming coordinator has applied its completed rounds."""
    output_dir = create_working_folder(spark, "live-models")
    load_runs = partial(load_table, spark, data_dir, "training_runs")
    replay_in_order(
        _updates(spark, data_dir),
        "update_id",
        lambda stream: rounds.start_models(stream, load_runs, output_dir),
    )
    models_df = rounds.read_models(load_runs(), output_dir).select(
        "run_id", "weights", "rounds_applied"
    )
    return explode_vector(models_df, "weights", "weight")


def stream_local_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's local gradient over all of its samples."""
    output_dir = create_working_folder(spark, "live-gradients")
    stream = replay_table(spark, data_dir, "party_samples", ["party_id", "features"])
    samples.start_gradients(stream, WARM_START_WEIGHTS, output_dir).awaitTermination()
    return explode_vector(samples.read_gradients(spark, output_dir), "gradient")


def stream_sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid sample with the stored five-feature model, or return an empty DataFrame if there is none."""
    model = get_serving_model(load_table(spark, data_dir, "model_specs"), MODEL_WIDTH)
    if model is None:
        return empty_frame(spark, samples.PREDICTION_SCHEMA)
    output_dir = create_working_folder(spark, "live-predictions")
    stream = replay_table(spark, data_dir, "party_samples", SAMPLE_COLUMNS)
    samples.start_predictions(
        stream, model.model_id, model.weights, output_dir
    ).awaitTermination()
    return samples.read_predictions(spark, output_dir)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "gradient_updates").select(
        *rounds.UPDATE_COLUMNS
    )
