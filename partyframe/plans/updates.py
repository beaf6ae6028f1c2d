"""Queries over the gradient updates that parties sent to the coordinator."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, get, when

from partyframe.federated import averaging
from partyframe.federated.averaging import ROUND_KEYS
from partyframe.federated.history import (
    apply_first_round,
    plan_round_blocks,
    run_models,
    compute_training_curves,
    compute_trajectories,
)
from partyframe.federated.reducers import CLIPPED_MEAN, MAJORITY_VOTE, reduce_rounds
from partyframe.federated.rosters import (
    audit_rounds,
    aggregate_complete_rounds,
    deduplicate_updates,
    get_rejected_updates,
    filter_valid_updates,
)
from partyframe.functions import vectors
from partyframe.jobs import coordinator_rounds
from partyframe.plans.shared import explode_vector
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import create_working_folder

log = logging.getLogger(__name__)


def coordinator_rounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coordinator job and return the stored weighted mean gradient of each complete round."""
    input_paths = [
        table_path(data_dir, name) for name in ("gradient_updates", "training_runs")
    ]
    rounds_df = coordinator_rounds.run(
        spark, *input_paths, create_working_folder(spark, "rounds")
    )
    return explode_vector(
        rounds_df.select(*ROUND_KEYS, "gradient", "total_samples", "num_parties"),
        "gradient",
    )


def gradient_vector_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gradient's element count, plus its sum and L2 norm if all elements are finite."""
    gradient = col("gradient")
    finite_gradient = when(vectors.all_finite(gradient), gradient)
    return load_table(spark, data_dir, "gradient_updates").select(
        "update_id",
        array_size(gradient).alias("num_elements"),
        vectors.element_sum(finite_gradient).alias("element_sum"),
        vectors.norm(finite_gradient).alias("l2_norm"),
    )


def party_round_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's aggregation weight per round."""
    return averaging.compute_party_shares(
        load_table(spark, data_dir, "gradient_updates")
    )


def weighted_gradient_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each round's gradients averaged by sample count. Rounds whose gradients differ in length are reported."""
    updates_df = load_table(spark, data_dir, "gradient_updates")
    means_df = averaging.weighted_mean(updates_df)
    report_table = StoredTable(spark, create_working_folder(spark, "ragged-rounds"))
    if num_ragged_rounds := report_table.replace(
        averaging.ragged_rounds(updates_df)
    ).count():
        log.warning(
            "%d rounds have gradients of different lengths; they are listed in %s",
            num_ragged_rounds,
            report_table.location,
        )
    return means_df


def plain_gradient_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each round's unweighted mean gradient."""
    return averaging.plain_mean(load_table(spark, data_dir, "gradient_updates"))


def clipped_gradient_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each round's gradients, clipped to within L2 distance 1 of their median to limit outlier influence."""
    return reduce_rounds(load_table(spark, data_dir, "gradient_updates"), CLIPPED_MEAN)


def gradient_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the element-wise majority sign of each round's gradients, ignoring magnitude."""
    return reduce_rounds(load_table(spark, data_dir, "gradient_updates"), MAJORITY_VOTE)


def aggregation_strategy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each round's weighted and unweighted mean gradients."""
    return averaging.compare_averaging_strategies(
        load_table(spark, data_dir, "gradient_updates")
    )


def party_gradient_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and cosine similarity between each update and its round's mean gradient."""
    divergence_df = averaging.add_divergence_metrics(
        load_table(spark, data_dir, "gradient_updates")
    )
    return divergence_df.select(
        "update_id", *ROUND_KEYS, "party_id", "distance", "cosine"
    )


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's weights before and after its first round."""
    models_df = run_models(load_table(spark, data_dir, "training_runs"))
    updated_models_df = apply_first_round(
        models_df, aggregate_complete_rounds(_load_counted_updates(spark, data_dir))
    )
    return explode_vector(updated_models_df, "weights", "old_weight").select(
        "run_id",
        "pos",
        "old_weight",
        get("new_weights", col("pos")).alias("new_weight"),
    )


def model_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's training curve from its logged gradients."""
    runs_df = load_table(spark, data_dir, "training_runs")
    rounds_df = aggregate_complete_rounds(_load_counted_updates(spark, data_dir))
    return compute_training_curves(
        compute_trajectories(run_models(runs_df), rounds_df, plan_round_blocks(runs_df))
    )


def round_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each planned round's missing parties and, if it is complete, its completion time."""
    return audit_rounds(
        _load_counted_updates(spark, data_dir),
        load_table(spark, data_dir, "training_runs"),
    )


def rejected_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates rejected by the coordinator, grouped by party and reason."""
    rejected_df = get_rejected_updates(
        load_table(spark, data_dir, "gradient_updates"),
        load_table(spark, data_dir, "training_runs"),
    )
    return rejected_df.groupBy("party_id", "reason").agg(
        count("*").alias("num_updates")
    )


def _load_counted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    updates_df = load_table(spark, data_dir, "gradient_updates")
    runs_df = load_table(spark, data_dir, "training_runs")
    return deduplicate_updates(filter_valid_updates(updates_df, runs_df))
