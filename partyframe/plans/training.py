"""Queries that profile the parties' samples and train models on them."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from partyframe.errors import EmptyInputError
from partyframe.federated import samples as sample_checks
from partyframe.federated.coordinator import Coordinator
from partyframe.federated.descent import TrainingSchedule
from partyframe.federated.fitting import compare_local_and_global_models
from partyframe.federated.local import predict, estimate_gradient
from partyframe.federated.models import compute_initial_gradients, get_initial_models
from partyframe.federated.reducers import MEDIAN, TRIMMED_MEAN
from partyframe.federated.rules import (
    NOISE_STD,
    ByParty,
    LocalData,
    LocalUpdate,
    MeanOverSamples,
    MedianOverSamples,
    least_squares,
    make_fedavg_rule,
)
from partyframe.federated.samples import MODEL_WIDTH, filter_usable_samples
from partyframe.functions import vectors
from partyframe.jobs import (
    convergence,
    feature_statistics,
    model_tables,
    supervised,
    training,
    training_session,
)
from partyframe.plans.shared import SEED, WARM_START_WEIGHTS, explode_vector
from partyframe.sources.local import empty_frame, collect_as_arrow
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.workspace import create_working_folder

EMBEDDING_WIDTH = 64
HOLDOUT_START = "2025-03-24 00:00:00"
# On linearly separable data, log loss decreases indefinitely as the weights grow, so treat this value as converged.
LOW_LOG_LOSS = 1e-3
MAX_GRADIENT_NORM = 2.5
LOCAL_STEPS, LOCAL_RATE = 4, 0.1
CONVERGENCE_SCHEDULE = TrainingSchedule(rounds=10, learning_rate=0.6, threshold=0.05)


def party_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each party's sample matrix and the number of rows that do not match it."""
    return sample_checks.party_shapes(load_table(spark, data_dir, "party_samples"))


def federated_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, variance, min and max by merging per-party statistics."""
    return feature_statistics.run(
        spark, _samples_path(data_dir), create_working_folder(spark, "statistics")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles per party and feature."""
    return feature_statistics.run_quantiles(
        spark, _samples_path(data_dir), create_working_folder(spark, "quantiles")
    )


def noisy_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forward pass with added noise on each valid sample."""
    predictions_df = predict(
        _load_valid_samples(spark, data_dir), WARM_START_WEIGHTS, NOISE_STD, SEED
    )
    return predictions_df.select("sample_id", "party_id", "prediction")


def local_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's gradient at the initial weights of every stored model."""
    models_df = get_initial_models(load_table(spark, data_dir, "model_specs"))
    gradients_df = compute_initial_gradients(
        models_df, load_table(spark, data_dir, "party_samples")
    )
    return explode_vector(
        gradients_df.select("model_id", "party_id", "gradient", "num_samples"),
        "gradient",
    )


def sampled_gradient_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the global gradient from a random 10% of the samples."""
    return estimate_gradient(
        _load_valid_samples(spark, data_dir), WARM_START_WEIGHTS, seed=SEED
    )


def federated_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job for three noisy rounds from zero and warm-start weights and return the stored models."""
    initial_weights = {"zero": [0.0] * MODEL_WIDTH, "warm": WARM_START_WEIGHTS}
    output_dir = create_working_folder(spark, "training")
    models_df = training.train(
        spark, _samples_path(data_dir), output_dir, initial_weights, seed=SEED
    )
    return _explode_weights(
        models_df.select(
            "start_kind", "weights", "weight_norm", "num_parties", "total_samples"
        )
    )


def federated_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-party sample counts and gradient norms for two noise-free rounds, with the weight norm after each."""
    output_dir = create_working_folder(spark, "round-report")
    try:
        return training.report_rounds(
            spark,
            _samples_path(data_dir),
            output_dir,
            start=WARM_START_WEIGHTS,
            noise=0.0,
        )
    except EmptyInputError:
        schema = "round_no int, party_id string, num_samples bigint, gradient_norm double, weight_norm double"
        return empty_frame(spark, schema)


def federated_convergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without noise from each stored initialization and return the final weights and convergence status."""
    specs_path = table_path(data_dir, "model_specs")
    output_dir = create_working_folder(spark, "convergence")
    return _explode_weights(
        convergence.run(
            spark, _samples_path(data_dir), output_dir, specs_path, noise=0.0
        )
    )


def federated_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full federated training session and return its report."""
    return training_session.run(
        spark,
        _samples_path(data_dir),
        create_working_folder(spark, "session"),
        seed=SEED,
    )


def federated_train_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for each model spec and return the final weights."""
    specs_path = table_path(data_dir, "model_specs")
    output_dir = create_working_folder(spark, "spec-models")
    return _explode_weights(
        model_tables.run_specs(spark, _samples_path(data_dir), specs_path, output_dir)
    )


def federated_train_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each run on samples from the parties on its roster and return the final weights."""
    runs_path = table_path(data_dir, "training_runs")
    output_dir = create_working_folder(spark, "run-models")
    return _explode_weights(
        model_tables.run_rosters(spark, _samples_path(data_dir), runs_path, output_dir)
    )


def federated_train_plain_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three rounds using the unweighted mean of the parties' gradients."""
    coordinator = Coordinator.for_least_squares(
        _load_valid_samples(spark, data_dir), MODEL_WIDTH, weighted=False
    )
    return _train_and_explode_weights(coordinator, np.array(WARM_START_WEIGHTS)).drop(
        "total_samples"
    )


def federated_train_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three rounds using the median of the parties' gradients, which is robust to a single outlier party."""
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "median-training")
    try:
        model_df = training.train(
            spark,
            samples_path,
            output_dir,
            {"warm": WARM_START_WEIGHTS},
            noise=0.0,
            reducer=MEDIAN,
        )
    except EmptyInputError:
        return empty_frame(spark, "pos int, weight double, num_parties bigint")
    return _explode_weights(model_df.select("weights", "num_parties"))


def federated_median_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resumable training with median aggregation from three initializations, with early stopping per model."""
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "median-convergence")
    initial_weights = {
        "zero": [0.0] * MODEL_WIDTH,
        "ones": [1.0] * MODEL_WIDTH,
        "warm": WARM_START_WEIGHTS,
    }
    try:
        models_df = training.train(
            spark,
            samples_path,
            output_dir,
            initial_weights,
            CONVERGENCE_SCHEDULE,
            noise=0.0,
            reducer=MEDIAN,
        )
    except EmptyInputError:
        schema = "start_kind string, pos int, weight double, rounds_run int, converged boolean, last_change double"
        return empty_frame(spark, schema)
    return _explode_weights(
        models_df.select(
            "start_kind", "weights", "rounds_run", "converged", "last_change"
        )
    )


@MeanOverSamples
def clipped_update(data: LocalData, weights: np.ndarray) -> LocalUpdate:
    """Compute a local update with predictions clipped to [-1, 1], as an example of a party-specific rule."""
    predictions = (data.features @ weights).clip(-1, 1)
    return LocalUpdate(predictions @ data.features / data.num_samples, data.num_samples)


def federated_custom_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights stored after each of three trimmed-mean rounds in which clinics clip their predictions."""
    clinics = collect_as_arrow(
        load_table(spark, data_dir, "parties")
        .filter(col("sector") == "clinic")
        .select("party_id")
    )
    rule = ByParty(
        dict.fromkeys(clinics["party_id"].to_pylist(), clipped_update),
        default=least_squares(),
    )
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "custom-training")
    model_df = training.train(
        spark,
        samples_path,
        output_dir,
        {"warm": WARM_START_WEIGHTS},
        rule=rule,
        reducer=TRIMMED_MEAN,
    )
    rounds_df = training.read_progress(spark, output_dir).join(
        model_df.drop("weights"), "start_kind"
    )
    return _explode_weights(
        rounds_df.select("round_no", "weights", "num_parties", "total_samples")
    )


def sample_gradients(data: LocalData, weights: np.ndarray) -> np.ndarray:
    """Compute per-sample gradients by multiplying each sample's features by its prediction."""
    return data.features * (data.features * weights).sum(axis=1, keepdims=True)


def clip_norm(gradient: np.ndarray) -> np.ndarray:
    """Clip a gradient's L2 norm to ``MAX_GRADIENT_NORM`` to limit any single party's influence on the model."""
    return gradient * (
        MAX_GRADIENT_NORM / max(MAX_GRADIENT_NORM, np.hypot.reduce(gradient))
    )


# Example of a rule that needs all of a party's samples: neither the median nor clipping can be computed per block.
clipped_median_update = MedianOverSamples(sample_gradients, clip_norm)


def federated_whole_party_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's clipped median gradient for three rounds, with the global weights after each round."""
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "whole-party-training")
    training.train(
        spark,
        samples_path,
        output_dir,
        {"warm": WARM_START_WEIGHTS},
        rule=clipped_median_update,
        keep_updates=True,
    )
    rounds_df = training.read_updates(spark, output_dir).join(
        training.read_progress(spark, output_dir), "round_no"
    )
    exploded_df = explode_vector(
        rounds_df.select("round_no", "party_id", "gradient", "num_samples", "weights"),
        "gradient",
    )
    return exploded_df.withColumn("weight", get("weights", "pos")).drop("weights")


def federated_train_local_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three FedAvg rounds in which each party reports its clipped mean gradient over four local steps."""
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "local-steps-training")
    rule = make_fedavg_rule(LOCAL_STEPS, LOCAL_RATE, clip_norm)
    schedule = TrainingSchedule(learning_rate=LOCAL_STEPS * LOCAL_RATE)
    try:
        model_df = training.train(
            spark,
            samples_path,
            output_dir,
            {"warm": WARM_START_WEIGHTS},
            schedule,
            rule=rule,
        )
    except EmptyInputError:
        return empty_frame(
            spark, "pos int, weight double, num_parties bigint, total_samples bigint"
        )
    return _explode_weights(model_df.select("weights", "num_parties", "total_samples"))


def federated_train_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three rounds on the embeddings, treating each label as a party."""
    samples_df = load_table(spark, data_dir, "embeddings").select(
        col("label").cast("string").alias("party_id"),
        col("embedding").cast("array<double>").alias("features"),
    )
    coordinator = Coordinator.for_least_squares(
        filter_usable_samples(samples_df, EMBEDDING_WIDTH), EMBEDDING_WIDTH
    )
    return _train_and_explode_weights(coordinator, np.ones(EMBEDDING_WIDTH))


def federated_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global regression model and return its weights and mean squared error."""
    try:
        model_df = supervised.run_regression(
            spark, _samples_path(data_dir), create_working_folder(spark, "regression")
        )
    except EmptyInputError:
        return empty_frame(
            spark, "pos int, weight double, total_samples bigint, mse double"
        )
    return _explode_weights(
        model_df.select("weights", "total_samples", (col("loss") * 2).alias("mse"))
    )


def federated_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for the final week's holdout samples using a model trained on the preceding weeks."""
    predictions_df = supervised.run_holdout(
        spark,
        _samples_path(data_dir),
        create_working_folder(spark, "holdout"),
        HOLDOUT_START,
    )
    return predictions_df.drop("label")


def party_local_versus_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's error under the global model and a local model trained only on its own data."""
    labelled_df = filter_usable_samples(
        load_table(spark, data_dir, "party_samples"), labelled=True
    )
    return compare_local_and_global_models(labelled_df, MODEL_WIDTH)


@MeanOverSamples
def logistic_update(data: LocalData, weights: np.ndarray) -> LocalUpdate:
    """Compute a logistic regression update for the target ``label > 0``, as an example of a user-defined rule."""
    signs = (data.labels > 0) * 2.0 - 1.0
    margins = signs * (data.features @ weights)
    losses = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0.0)
    error_probs = -np.expm1(-losses)
    return LocalUpdate(
        -(signs * error_probs) @ data.features / len(signs), len(signs), losses.mean()
    )


def federated_custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a global binary classifier and return its weights and log loss."""
    samples_path = _samples_path(data_dir)
    output_dir = create_working_folder(spark, "classifier")
    try:
        model_df = supervised.run_custom(
            spark,
            samples_path,
            output_dir,
            logistic_update,
            linear=True,
            target_loss=LOW_LOG_LOSS,
        )
    except EmptyInputError:
        return empty_frame(
            spark, "pos int, weight double, total_samples bigint, log_loss double"
        )
    return _explode_weights(
        model_df.select("weights", "total_samples", col("loss").alias("log_loss"))
    )


def _samples_path(data_dir: str) -> str:
    return table_path(data_dir, "party_samples")


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_samples(load_table(spark, data_dir, "party_samples"))


def _explode_weights(models_df: DataFrame) -> DataFrame:
    return explode_vector(models_df, "weights", "weight")


def _train_and_explode_weights(
    coordinator: Coordinator, initial_weights: np.ndarray
) -> DataFrame:
    try:
        weights = coordinator.train(initial_weights)
    except EmptyInputError:
        weights = []
    return _explode_weights(
        coordinator.census().select(vectors.literal(weights).alias("weights"), "*")
    )
