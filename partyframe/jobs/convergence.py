"""Train models from multiple initial weight vectors until convergence."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count

from partyframe.errors import EmptyInputError
from partyframe.federated.blocks import condense
from partyframe.federated.descent import UNTIL_CONVERGED, TrainingSchedule
from partyframe.federated.models import train_with_history
from partyframe.federated.rules import NOISE_STD
from partyframe.federated.samples import (
    MODEL_WIDTH,
    SAMPLE_COLUMNS,
    filter_usable_samples,
)
from partyframe.functions import vectors
from partyframe.functions.randomness import normal_vector
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    samples: str,
    output: str,
    specs: str | None = None,
    threshold: float = UNTIL_CONVERGED.threshold,
    max_rounds: int = UNTIL_CONVERGED.rounds,
    rate: float = UNTIL_CONVERGED.learning_rate,
    width: int = MODEL_WIDTH,
    noise: float = NOISE_STD,
    seed: int = 0,
) -> DataFrame:
    """Train each model until its weight change falls below ``threshold`` or ``max_rounds`` is reached.

    Models in ``specs`` start from their ``initial_weights`` (zeros if null) and are skipped unless those are ``width``
    finite numbers. Without ``specs``, a single model is initialised randomly. Overwrites the ``round_log`` (change and
    weight norm per round) and ``models`` tables, and returns ``models``.
    """
    if max_rounds < 1:
        raise ValueError(
            f"training to convergence takes at least one round, not {max_rounds}"
        )
    usable_df = filter_usable_samples(
        read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS), width
    )
    if usable_df.isEmpty():
        raise EmptyInputError(f"{samples} has no usable samples of width {width}")

    initial_df = _load_initial_weights(spark, specs, width, seed).withColumn(
        "width", array_size("weights")
    )
    schedule = TrainingSchedule(max_rounds, rate, threshold)
    history_df = train_with_history(
        initial_df, condense(usable_df, [width], keys=[]), schedule, noise, seed
    )
    round_log_df = StoredTable(spark, output, "round_log").replace(
        history_df.withColumn("weight_norm", vectors.norm(col("weights")))
    )
    if log.isEnabledFor(logging.INFO):
        round_stats_df = round_log_df.groupBy("round_no").agg(
            count("*"), F.max("change"), F.max("weight_norm")
        )
        for summary in sorted(round_stats_df.collect()):
            log.info(
                "round %d: %d models, largest change %.6g, largest weight norm %.6g",
                *summary,
            )

    models_df = round_log_df.filter("is_last").select(
        "model_id",
        "weights",
        col("round_no").alias("rounds_run"),
        "converged",
        col("change").alias("last_change"),
    )
    return StoredTable(spark, output, "models").replace(models_df)


def _load_initial_weights(
    spark: SparkSession, specs: str | None, width: int, seed: int
) -> DataFrame:
    if specs is None:
        return spark.range(1).select(
            col("id").alias("model_id"), normal_vector(width, seed).alias("weights")
        )
    specs_df = read_validated_table(
        spark, specs, "model_specs", ["model_id", "initial_weights"]
    )
    initial_df = specs_df.select(
        "model_id",
        coalesce("initial_weights", vectors.filled(0.0, width)).alias("weights"),
    )
    return initial_df.filter(vectors.is_usable(col("weights"), width))
