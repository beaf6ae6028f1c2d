"""Apply completed rounds to each run's model, in round order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, get, lit, max_by, sqrt, when

from partyframe.federated.averaging import ROUND_KEYS, explode_gradients
from partyframe.federated.descent import UNTIL_CONVERGED
from partyframe.federated.models import with_defaults
from partyframe.functions import vectors
from partyframe.operators.joins import join_lookup
from partyframe.operators.running import with_running_aggregate

# Maximum number of values (planned rounds times width) that a single task may process for one run.
MAX_RUN_VALUES = 200_000
ROUNDS_PER_BLOCK = 1024


def run_models(runs: DataFrame) -> DataFrame:
    """Return each run's initial model, dropping runs whose initial weights are not ``dim`` finite values."""
    models = with_defaults(runs).filter(vectors.is_usable(col("weights"), col("dim")))
    return models.select(
        "run_id",
        "weights",
        lit(0).alias("rounds_applied"),
        "num_rounds",
        "learning_rate",
    )


def apply_first_round(models: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return the models whose round 1 is complete, with ``new_weights`` from that round's gradient descent step."""
    first_round = rounds.filter(col("round_no") == 1).select("run_id", "gradient")
    new_weights = vectors.add_scaled(
        col("weights"), col("gradient"), -col("learning_rate")
    )
    return models.join(first_round, "run_id").select(
        *models.columns, new_weights.alias("new_weights")
    )


def plan_round_blocks(runs: DataFrame) -> list[Column]:
    """Return the block columns that :func:`compute_trajectories` uses to partition each run across tasks.

    The list is empty unless some run exceeds ``MAX_RUN_VALUES``.
    """
    long_runs = with_defaults(runs).filter(
        col("num_rounds").cast("bigint") * col("dim") > MAX_RUN_VALUES
    )
    return [] if long_runs.isEmpty() else [floor(col("round_no") / ROUNDS_PER_BLOCK)]


def compute_trajectories(
    models: DataFrame, rounds: DataFrame, block_cols: Sequence[Column]
) -> DataFrame:
    """Return the ``step`` subtracted and the resulting ``weight`` per run, newly applied round and ``pos``.

    Rounds after the model's ``rounds_applied`` are applied up to its ``num_rounds``, stopping before the first
    incomplete round. ``block_cols`` come from :func:`plan_round_blocks`.
    """
    round_no = col("round_no")
    rounds_applied = col("rounds_applied")
    joined = join_lookup(rounds.select(*ROUND_KEYS, "gradient"), models, ["run_id"])
    pending_rounds = joined.filter(
        (round_no > rounds_applied) & (round_no <= col("num_rounds"))
    ).withColumn("one", lit(1))
    running_counts = with_running_aggregate(
        pending_rounds, F.sum, "one", ["run_id"], ["round_no"], block_cols
    )
    consecutive_rounds = running_counts.filter(
        round_no - 1 == rounds_applied + coalesce("before", lit(0))
    )

    # Include the initial weight in the first term so steps are subtracted sequentially, matching a live coordinator.
    step = col("learning_rate") * col("value")
    initial_weight = when(
        round_no - 1 == rounds_applied, get("weights", col("pos"))
    ).otherwise(0.0)
    terms = explode_gradients(consecutive_rounds).select(
        *ROUND_KEYS, "pos", step.alias("step"), (initial_weight - step).alias("term")
    )
    running_sums = with_running_aggregate(
        terms, F.sum, "term", ["run_id", "pos"], ["round_no"], block_cols
    )
    return running_sums.select(
        *ROUND_KEYS,
        "pos",
        "step",
        (coalesce("before", lit(0.0)) + col("term")).alias("weight"),
    )


def get_latest_models(trajectories: DataFrame) -> DataFrame:
    """Return the latest ``weights`` and ``rounds_applied`` of each model updated by :func:`compute_trajectories`."""
    latest_weights = trajectories.groupBy("run_id", "pos").agg(
        max_by("weight", "round_no").alias("weight"),
        F.max("round_no").alias("round_no"),
    )
    return latest_weights.groupBy("run_id").agg(
        vectors.collect_vector(col("pos"), col("weight")).alias("weights"),
        F.max("round_no").alias("rounds_applied"),
    )


def compute_training_curves(
    trajectories: DataFrame, threshold: float = UNTIL_CONVERGED.threshold
) -> DataFrame:
    """Return ``weight_norm``, ``weight_change`` and a convergence flag per round of :func:`compute_trajectories`."""
    weight, step = col("weight"), col("step")
    norms = (
        trajectories.groupBy(*ROUND_KEYS)
        .agg(
            sqrt(F.sum(weight * weight)).alias("weight_norm"),
            sqrt(F.sum(step * step)).alias("weight_change"),
        )
        .withColumns(
            {
                name: coalesce(name, lit(0.0))
                for name in ("weight_norm", "weight_change")
            }
        )
    )
    return norms.withColumn(
        "below_threshold", (col("round_no") > 1) & (col("weight_change") < threshold)
    )
