"""Train many wide models by cogrouping their weights with party blocks and returning only gradients."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    pmod,
    xxhash64,
)

from partyframe.arrow import to_vectors
from partyframe.federated.blocks import to_matrix
from partyframe.functions import vectors
from partyframe.operators.joins import join_lookup
from partyframe.storage.workspace import materialize

# Target number of weight values per block replica. A party whose runs exceed this is split across multiple tasks.
WEIGHTS_PER_TILE = 1 << 22
_TILE_KEYS = ["party_id", "width", "tile"]


def explode_rosters(runs: DataFrame) -> DataFrame:
    """Explode each run's roster into one row per distinct party."""
    return runs.select(
        "run_id", "width", explode(array_distinct("roster")).alias("party_id")
    )


def train_by_exchange(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute each run's final ``weights``, ``num_parties`` and ``total_samples`` from stored, condensed ``blocks``.

    Each round processes all runs in one pass, computing a party's gradients for its runs with two matrix products.
    """
    join_keys = ["party_id", "width"]
    members = join_lookup(explode_rosters(runs), blocks.drop("cells"), join_keys)
    tile_counts = members.groupBy(*join_keys).agg(
        ceil(F.sum("width") / WEIGHTS_PER_TILE).alias("tiles")
    )
    tile_id = pmod(xxhash64("run_id"), col("tiles"))
    members = materialize(
        join_lookup(members, tile_counts, join_keys).withColumn("tile", tile_id),
        "seats",
    )
    replicas = join_lookup(
        members.select(*_TILE_KEYS).distinct(), blocks, join_keys
    ).select(*_TILE_KEYS, "cells")
    sizes = members.groupBy("run_id").agg(
        F.sum("num_samples").alias("total_samples"), count("*").alias("num_parties")
    )

    models = materialize(runs.join(sizes, "run_id"), "models")
    for completed_rounds in range(models.agg(F.max("num_rounds")).first()[0] or 0):
        active = models.filter(col("num_rounds") > completed_rounds).select(
            "run_id", "weights"
        )
        requests = join_lookup(
            members.select("run_id", *_TILE_KEYS), active, ["run_id"]
        ).toDF("run_id", *_TILE_KEYS, "weights")
        cogrouped = requests.groupBy(*_TILE_KEYS).cogroup(replicas.groupBy(*_TILE_KEYS))
        partials = cogrouped.applyInArrow(
            _compute_gradient_sums, "run_id bigint, sums binary"
        )
        totals = partials.groupBy("run_id").applyInArrow(
            _sum_partial_gradients, "run_id bigint, total array<double>"
        )
        new_weights = vectors.add_scaled(
            col("weights"), col("total"), -col("learning_rate") / col("total_samples")
        )
        updated = models.join(totals, "run_id", "left").withColumn(
            "weights", coalesce(new_weights, "weights")
        )
        models = materialize(updated.drop("total"), "models")
    return models


def _compute_gradient_sums(asked: pa.Table, block: pa.Table) -> pa.Table:
    """Compute each run's partial gradient: the sum of ``features * prediction`` over the party's samples."""
    sums = []
    if asked.num_rows:
        weights = np.array(to_vectors(asked["weights"].combine_chunks()))
        factor = to_matrix(block["cells"][0], weights.shape[1])
        sums = [row.tobytes() for row in weights @ factor.T @ factor]
    return pa.table({"run_id": asked["run_id"], "sums": pa.array(sums, pa.binary())})


def _sum_partial_gradients(
    answers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in answers:
        total = sum((np.frombuffer(sums.as_buffer()) for sums in batch["sums"]), total)
    yield pa.record_batch({"run_id": batch["run_id"][:1], "total": [total]})
