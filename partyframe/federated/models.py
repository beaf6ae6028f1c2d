"""Train and apply tables of models in bulk.

Samples are condensed once per party and width. Each model then needs only one small matrix, so all of its rounds run
in the task that holds its row. The total cost is one pass over the samples plus a small overhead per model.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_size, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from partyframe.arrow import to_vectors
from partyframe.federated.blocks import condense, merge_blocks, to_matrix
from partyframe.federated.descent import (
    FIXED_ROUNDS,
    Round,
    TrainingSchedule,
    run_gradient_descent,
    compute_final_weights,
)
from partyframe.federated.exchange import explode_rosters, train_by_exchange
from partyframe.federated.rules import LocalData, least_squares
from partyframe.federated.samples import MODEL_WIDTH, filter_usable_samples
from partyframe.functions import vectors
from partyframe.operators.joins import join_lookup
from partyframe.operators.ordering import first_per_key
from partyframe.storage.workspace import materialize

# Up to this width, a block is at most 32 KB.
MAX_POOLED_WIDTH = 64
_HISTORY_TYPE = "array<struct<round_no: int, weights: array<double>, change: double, converged: boolean>>"


def with_defaults(specs: DataFrame) -> DataFrame:
    """Fill in default settings for model specs or runs. ``weights`` is ``initial_weights``, or ``dim`` zeros if null."""
    return specs.withColumns(
        {
            "weights": coalesce(
                "initial_weights",
                vectors.filled(0.0, coalesce("dim", lit(MODEL_WIDTH))),
            ),
            "num_rounds": coalesce("num_rounds", lit(FIXED_ROUNDS.rounds)),
            "learning_rate": coalesce("learning_rate", lit(FIXED_ROUNDS.learning_rate)),
        }
    ).drop("initial_weights")


def get_initial_models(specs: DataFrame) -> DataFrame:
    """Apply :func:`with_defaults`, keep models with non-empty, finite initial weights, and add their ``width``."""
    return (
        with_defaults(specs)
        .where(vectors.is_usable(col("weights")))
        .withColumn("width", array_size("weights"))
    )


def get_serving_models(specs: DataFrame) -> DataFrame:
    """Return the serving model for each ``width``: the lowest ``model_id`` with usable stored ``weights``."""
    stored_models = get_initial_models(specs.where(col("initial_weights").isNotNull()))
    return first_per_key(
        stored_models.select("width", "model_id", "weights"), ["width"], ["model_id"]
    )


def get_serving_model(specs: DataFrame, width: int) -> Row | None:
    """Return the row of :func:`get_serving_models` for ``width``, or ``None`` if there is no match."""
    return get_serving_models(specs).where(col("width") == width).first()


def compute_initial_gradients(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute ``gradient`` and ``num_samples`` per model from :func:`get_initial_models` and party of matching width."""

    @arrow_udf("array<double>")
    def compute_gradient(
        weights: pa.Array, cells: pa.Array, sample_counts: pa.Array
    ) -> pa.Array:
        rule = least_squares()
        gradients = [
            rule(data, initial_weights).gradient
            for initial_weights, data in _iter_model_data(weights, cells, sample_counts)
        ]
        return pa.array(gradients, pa.list_(pa.float64()))

    model_party_pairs = _condense_for_models(models, samples, ["party_id"]).join(
        models, "width"
    )
    return model_party_pairs.withColumn(
        "gradient", compute_gradient("weights", "cells", "num_samples")
    ).drop("cells")


def train_on_all_parties(models: DataFrame, samples: DataFrame) -> DataFrame:
    """Train each model from :func:`get_initial_models` on all usable samples of its width.

    Each model uses its own learning rate and number of rounds. ``weights`` is replaced with the final weights and
    ``total_samples`` is added. Models without samples are dropped.
    """
    return _train(
        join_lookup(models, _condense_for_models(models, samples, keys=[]), ["width"])
    )


def train_on_rosters(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Like :func:`train_on_all_parties`, but each run uses only the parties on its ``roster``; adds ``num_parties``.

    Each party is read once, even if it is on thousands of rosters. A narrow run gets a copy of each party's small block
    and trains in a single task. A wide run leaves the blocks in place and exchanges only weights and gradients each round.
    """
    widths = _collect_widths(runs)
    blocks = condense(filter_usable_samples(samples, width=None), widths)
    if max(widths, default=0) <= MAX_POOLED_WIDTH:
        return _train_pooled(runs, blocks)
    blocks = materialize(blocks, "blocks")
    if blocks.where(col("width") > MAX_POOLED_WIDTH).isEmpty():
        return _train_pooled(runs, blocks)
    # Pooling transfers up to ``width`` rows per block, while an exchange transfers the equivalent of two rows per round.
    is_wide = (col("width") > MAX_POOLED_WIDTH) & (col("num_rounds") < col("width") / 2)
    return _train_pooled(runs.where(~is_wide), blocks).unionByName(
        train_by_exchange(runs.where(is_wide), blocks)
    )


def train_with_history(
    models: DataFrame,
    pooled_blocks: DataFrame,
    schedule: TrainingSchedule,
    noise_std: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Train every model with the same ``schedule`` and return one row per ``model_id`` and executed round.

    ``pooled_blocks`` holds one block per width. Each output row has ``round_no``, the retained ``weights``, the step
    norm ``change``, ``converged`` and ``is_last``.
    """
    history_type = DataType.fromDDL(_HISTORY_TYPE)
    arrow_type = to_arrow_type(history_type)

    @arrow_udf(history_type)
    def compute_history(
        model_ids: pa.Array, weights: pa.Array, cells: pa.Array, sample_counts: pa.Array
    ) -> pa.Array:
        histories = []
        for model_id, (initial_weights, data) in zip(
            model_ids.to_pylist(), _iter_model_data(weights, cells, sample_counts)
        ):
            seeded_data = data._replace(
                random=np.random.default_rng([seed % 2**64, model_id % 2**64])
            )
            histories.append(
                [
                    vars(result)
                    for result in _iter_training_rounds(
                        initial_weights, seeded_data, schedule, noise_std
                    )
                ]
            )
        return pa.array(histories, arrow_type)

    model_histories = join_lookup(models, pooled_blocks, ["width"]).select(
        "model_id",
        compute_history("model_id", "weights", "cells", "num_samples").alias("history"),
    )
    is_last = col("converged") | (col("round_no") == schedule.rounds)
    return model_histories.select("model_id", inline("history")).withColumn(
        "is_last", is_last
    )


def _collect_widths(models: DataFrame) -> list[int]:
    # Safe to collect: n distinct widths require at least n * n / 2 weights in the input, so n is small.
    return [row.width for row in models.select("width").distinct().collect()]


def _condense_for_models(
    models: DataFrame, samples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Condense the usable samples whose width matches at least one model."""
    return condense(
        filter_usable_samples(samples, width=None), _collect_widths(models), keys
    )


def _train_pooled(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    roster_blocks = join_lookup(
        explode_rosters(runs), blocks, ["party_id", "width"]
    ).withColumn("num_parties", lit(1).cast("long"))
    pooled_blocks = merge_blocks(
        roster_blocks, ["run_id"], counts=["num_samples", "num_parties"]
    )
    return _train(runs.join(pooled_blocks, ["run_id", "width"]))


def _train(models: DataFrame) -> DataFrame:
    @arrow_udf("array<double>")
    def train(
        weights: pa.Array,
        cells: pa.Array,
        sample_counts: pa.Array,
        round_counts: pa.Array,
        learning_rates: pa.Array,
    ) -> pa.Array:
        inputs = zip(
            _iter_model_data(weights, cells, sample_counts),
            map(TrainingSchedule, round_counts.to_pylist(), learning_rates.to_pylist()),
        )
        final_weights = [
            compute_final_weights(
                initial, _iter_training_rounds(initial, data, schedule)
            )
            for (initial, data), schedule in inputs
        ]
        return pa.array(final_weights, pa.list_(pa.float64()))

    trained_weights = train(
        "weights", "cells", "num_samples", "num_rounds", "learning_rate"
    )
    return (
        models.withColumn("weights", trained_weights)
        .withColumnRenamed("num_samples", "total_samples")
        .drop("cells")
    )


def _iter_model_data(
    weights: pa.Array, cells: pa.Array, sample_counts: pa.Array
) -> Iterator[tuple[np.ndarray, LocalData]]:
    for vector, block, num_samples in zip(
        to_vectors(weights), cells, sample_counts.to_pylist()
    ):
        yield vector, LocalData(to_matrix(block, len(vector)), None, num_samples)


def _iter_training_rounds(
    initial_weights: np.ndarray,
    pooled_data: LocalData,
    schedule: TrainingSchedule,
    noise_std: float = 0.0,
) -> Iterator[Round]:
    """Train on a pooled block, whose gradient equals the sample-weighted average of its parties' gradients."""
    rule = least_squares(noise_std)
    return run_gradient_descent(
        lambda weights, round_no: rule(pooled_data, weights).gradient,
        initial_weights,
        schedule,
    )
