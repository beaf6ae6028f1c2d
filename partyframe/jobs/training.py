"""Train federated models in checkpointed, resumable rounds.

Each output directory holds one training run. Every stage is committed once, so a rerun skips completed stages and
resumes after the last completed round, using the stored blocks rather than the samples.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from pkgutil import resolve_name

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, get, inline, lit, struct

from partyframe.errors import EmptyInputError
from partyframe.federated.blocks import BLOCK_SETTINGS
from partyframe.federated.coordinator import Coordinator
from partyframe.federated.descent import (
    FIXED_ROUNDS,
    GradientsFn,
    Round,
    TrainingSchedule,
    run_batched_gradient_descent,
)
from partyframe.federated.fingerprint import fingerprint
from partyframe.federated.reducers import (
    CLIPPED_MEAN,
    MAJORITY_VOTE,
    MEDIAN,
    TRIMMED_MEAN,
    RoundRule,
)
from partyframe.federated.rules import NOISE_STD, LocalRule
from partyframe.federated.samples import (
    MODEL_WIDTH,
    SAMPLE_COLUMNS,
    get_rejected_samples,
    filter_usable_samples,
)
from partyframe.functions import vectors
from partyframe.operators.ordering import first_per_key
from partyframe.session import default_settings
from partyframe.sources.local import from_arrow
from partyframe.sources.tables import count_and_digest, read_validated_table
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable, side_by_side

log = logging.getLogger(__name__)

ROBUST_REDUCERS = {
    "median": MEDIAN,
    "trimmed-mean": TRIMMED_MEAN,
    "clipped-mean": CLIPPED_MEAN,
    "vote": MAJORITY_VOTE,
}


def run(
    spark: SparkSession,
    samples: str,
    output: str,
    rounds: int = FIXED_ROUNDS.rounds,
    rate: float = FIXED_ROUNDS.learning_rate,
    width: int = MODEL_WIDTH,
    start: Sequence[float] = (),
    noise: float = NOISE_STD,
    seed: int = 0,
    plain_mean: bool = False,
    robust: str | None = None,
    rule: str | None = None,
    keep_updates: bool = False,
    threshold: float | None = None,
    labelled: bool = False,
) -> DataFrame:
    """Train one federated model in resumable rounds, stopping early if the weight change falls below ``threshold``.

    The initial weights are ``start``, or ``width`` zeros by default. ``rule`` is the import path of a custom local rule.
    """
    if robust is not None and robust not in ROBUST_REDUCERS:
        raise ValueError(
            f"unknown way to combine gradients {robust!r}; choose from {list(ROBUST_REDUCERS)}"
        )
    initial_weights = {"given": start} if len(start) else {"zero": [0.0] * width}
    schedule = TrainingSchedule(rounds, rate, threshold)
    rules = resolve_name(rule) if rule else None, ROBUST_REDUCERS.get(robust)
    return train(
        spark,
        samples,
        output,
        initial_weights,
        schedule,
        noise,
        seed,
        not plain_mean,
        *rules,
        keep_updates,
        labelled,
    )


def train(
    spark: SparkSession,
    samples: str,
    output: str,
    initial_weights: Mapping[str, Sequence[float]],
    schedule: TrainingSchedule = FIXED_ROUNDS,
    noise: float = NOISE_STD,
    seed: int = 0,
    weighted: bool = True,
    rule: LocalRule | None = None,
    reducer: RoundRule | None = None,
    keep_updates: bool = False,
    labelled: bool = False,
) -> DataFrame:
    """Train one model per named vector in ``initial_weights``, sharing each pass over the data.

    All vectors must have the same width. A custom ``rule`` replaces noisy least squares, and ``reducer`` replaces
    gradient averaging. Writes the ``rejected`` (unusable samples with a reason), ``shapes``, ``progress`` (weights per
    round) and ``model`` tables, and returns ``model``. With ``keep_updates``, also writes ``updates`` (gradients per
    party and round). Resuming fails if the settings, sample files, or the rules' code or captured values have changed.

    If the schedule has a threshold, early stopping applies to each model independently; ``rounds_run``, ``converged``
    and ``last_change`` record the outcome. With ``labelled``, the rule also receives the labels, and samples without a
    finite label are rejected.
    """
    weights = np.array(list(initial_weights.values()), dtype=float)
    width = weights.shape[1]
    samples_df = read_validated_table(
        spark,
        samples,
        "party_samples",
        [*SAMPLE_COLUMNS, "label"] if labelled else SAMPLE_COLUMNS,
    )
    usable_df = filter_usable_samples(samples_df, width, labelled)
    if usable_df.isEmpty():
        raise EmptyInputError(f"{samples} has no usable samples of width {width}")

    num_rows, digest = count_and_digest(samples_df)
    settings = {
        "samples": [filesystem.qualify(spark, samples), num_rows, digest],
        "starts": dict(zip(initial_weights, weights.tolist())),
        "learning_rate": schedule.learning_rate,
        "threshold": schedule.threshold,
        "labelled": labelled,
        "noise": noise,
        "seed": seed,
        "weighted": weighted,
        "rules": fingerprint([rule, reducer]),
        "keep_updates": keep_updates,
    }
    if not filesystem.claim_marker(
        spark, filesystem.join(output, "settings.json"), json.dumps(settings)
    ):
        raise ValueError(
            f"{output} holds a training with other samples or settings; choose a new output folder"
        )

    def write_once(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, output, name).replace(df, version=0)

    def write_auxiliary_tables() -> None:
        shapes_df = write_once(
            "shapes", coordinator.party_sizes().withColumn("dim", lit(width))
        )
        all_rows_used = shapes_df.agg(F.sum("num_samples")).first()[0] == num_rows
        write_once(
            "rejected",
            get_rejected_samples(
                samples_df.limit(0) if all_rows_used else samples_df, width, labelled
            ),
        )

    def compute_gradients(
        models: Mapping[str, np.ndarray], round_no: int
    ) -> np.ndarray:
        updates_df = coordinator.updates(list(models.values()), round_no)
        if keep_updates:
            tag_columns = {
                "start_kind": get(lit(list(models)), "candidate"),
                "round_no": lit(round_no),
            }
            updates_df = StoredTable(spark, output, "updates").append(
                updates_df.withColumns(tag_columns), round_no
            )
        return coordinator.combined(updates_df, (len(models), width))

    options = {
        "store": partial(write_once, "blocks"),
        "weighted": weighted,
        "seed": seed,
        "reducer": reducer,
    }
    if rule is None:
        coordinator = Coordinator.for_least_squares(
            usable_df, width, labelled, noise, **options
        )
    else:
        coordinator = Coordinator.for_rule(usable_df, rule, labelled, **options)
    with default_settings(spark, BLOCK_SETTINGS), side_by_side(spark, 1) as submit:
        submit(write_auxiliary_tables)
        final_rounds = _run_rounds(
            compute_gradients,
            StoredTable(spark, output, "progress"),
            dict(zip(initial_weights, weights)),
            schedule,
        )

    model_df = coordinator.census().select(
        inline(array(*map(_to_model_struct, final_rounds, final_rounds.values()))), "*"
    )
    return StoredTable(spark, output, "model").replace(
        model_df.withColumn("weight_norm", vectors.norm(col("weights")))
    )


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Read the resulting ``weights``, ``change`` and ``converged`` per ``start_kind`` and completed ``round_no``."""
    return StoredTable(spark, output, "progress").read()


def read_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read each party's ``gradient``, ``loss`` and ``num_samples`` per ``start_kind`` and ``round_no``.

    Only available if training ran with ``keep_updates``.
    """
    return StoredTable(spark, output, "updates").read().drop("candidate")


def report_rounds(
    spark: SparkSession,
    samples: str,
    output: str,
    rounds: int = 2,
    rate: float = FIXED_ROUNDS.learning_rate,
    start: Sequence[float] = (0.0,) * MODEL_WIDTH,
    noise: float = NOISE_STD,
    seed: int = 0,
) -> DataFrame:
    """Train for a few rounds and report each party's sample count and gradient norm per round.

    Overwrites and returns the ``contributions`` table.
    """
    usable_df = filter_usable_samples(
        read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS),
        len(start),
    )
    coordinator = Coordinator.for_least_squares(
        usable_df, len(start), noise=noise, seed=seed
    )
    return coordinator.report(
        start,
        TrainingSchedule(rounds, rate),
        StoredTable(spark, output, "contributions").replace,
    )[0]


def _run_rounds(
    gradients_fn: GradientsFn,
    progress_table: StoredTable,
    initial_weights: Mapping[str, np.ndarray],
    schedule: TrainingSchedule,
) -> dict[str, Round]:
    """Run the training rounds, resuming from the last checkpoint.

    Each round is committed as one version of ``progress_table``, written in the background while the next round runs.
    """
    latest_rounds = {
        name: Round(0, weights) for name, weights in initial_weights.items()
    }
    if progress_table.versions():
        checkpoints_df = progress_table.read().filter(
            col("round_no") <= schedule.rounds
        )
        for row in first_per_key(
            checkpoints_df, ["start_kind"], [desc("round_no")]
        ).collect():
            log.info("resuming %s after round %d", row.start_kind, row.round_no)
            latest_rounds[row.start_kind] = Round(
                row.round_no, np.array(row.weights), row.change, row.converged
            )
    with side_by_side(progress_table.spark, 1) as submit:
        pending_write = None
        for round_no, results in run_batched_gradient_descent(
            gradients_fn, latest_rounds, schedule
        ):
            latest_rounds |= results
            log.info(
                "round %d: weight norms %s",
                round_no,
                {name: result.weight_norm for name, result in results.items()},
            )
            records = pa.Table.from_pylist(
                [
                    {"start_kind": name, **vars(result)}
                    for name, result in results.items()
                ]
            )
            models_df = (
                from_arrow(progress_table.spark, records)
                .coalesce(1)
                .withColumn("round_no", lit(round_no))
            )
            if pending_write:
                pending_write.result()
            pending_write = submit(progress_table.append, models_df, round_no)
    return latest_rounds


def _to_model_struct(name: str, last: Round) -> Column:
    return struct(
        lit(name).alias("start_kind"),
        vectors.literal(last.weights).alias("weights"),
        lit(last.round_no).alias("rounds_run"),
        lit(last.converged).alias("converged"),
        lit(last.change).cast("double").alias("last_change"),
    )
