"""Aggregate each round's gradients with a custom aggregation rule."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from partyframe.arrow import coalesce_batches, group_rows, to_numpy, to_vectors
from partyframe.errors import EmptyInputError, TooLargeError
from partyframe.federated.averaging import (
    ROUND_KEYS,
    explode_gradients,
    filter_usable_updates,
)
from partyframe.functions import vectors
from partyframe.operators.joins import concat, join_lookup
from partyframe.operators.ranks import MEDIAN_TRIM, trimmed_mean, trimmed_means
from partyframe.operators.skew import find_hot_keys, split_by_hot_keys
from partyframe.storage.workspace import materialize

# Rounds with more gradient elements than this are processed separately, and split across tasks if the rule allows.
MAX_ROUND_VALUES = 1_000_000
# Per-task memory limit: 512 MB of gradient elements, or the equivalent in ids and counts.
MAX_TASK_VALUES = 64_000_000
_UPDATE_OVERHEAD_VALUES = 4
# Even the narrowest slice holds every update's id and count. Above this limit, use the rule's ``as_frames`` if set.
_MAX_SLICE_UPDATES = MAX_ROUND_VALUES // (1 + _UPDATE_OVERHEAD_VALUES)
_ELEMENT_COLUMNS = [*ROUND_KEYS, "pos", "gradient", "num_updates"]
_RESULT_SCHEMA = "run_id bigint, round_no int, num_updates bigint, result array<double>"


class RoundUpdates(NamedTuple):
    """A round's updates, one per array entry or ``gradients`` row, ordered by arrival (by party during training)."""

    party_ids: np.ndarray
    gradients: np.ndarray
    num_samples: np.ndarray


RoundRule = Callable[[RoundUpdates], np.ndarray]


@dataclass(frozen=True)
class ElementWise:
    """A round rule that aggregates each position independently, so it can run on gradient slices.

    ``as_frames`` is an optional DataFrame implementation, used for rounds with too many updates for one task.
    """

    rule: RoundRule
    as_frames: Callable[[DataFrame], DataFrame] | None = None

    def __call__(self, updates: RoundUpdates) -> np.ndarray:
        return self.rule(updates)


@dataclass(frozen=True)
class VectorWise:
    """A round rule that requires full gradient vectors, with a DataFrame implementation for large rounds."""

    rule: RoundRule
    as_frames: Callable[[DataFrame], DataFrame]

    def __call__(self, updates: RoundUpdates) -> np.ndarray:
        return self.rule(updates)


def reduce_rounds(
    updates: DataFrame,
    rule: RoundRule,
    max_values: int = MAX_ROUND_VALUES,
    task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Aggregate usable updates with ``rule``, returning ``gradient`` and ``num_updates`` per round and ``pos``.

    For rounds with more than ``max_values`` elements, an :class:`ElementWise` rule runs in parallel on gradient slices,
    or uses its DataFrame implementation if it has one and there are too many updates. A :class:`VectorWise` rule always
    uses its DataFrame implementation for such rounds. Any other rule receives each round in full, and a round exceeding
    ``task_values`` raises ``TooLargeError``. Rounds with mismatched gradient lengths produce no rows.
    """
    return _reduce(filter_usable_updates(updates), rule, max_values, task_values)


def combine(updates: DataFrame, rule: RoundRule, num_candidates: int) -> np.ndarray:
    """Aggregate a coordinator's updates with ``rule``, returning one row per candidate.

    Every party's result is passed to the rule, even if it overflowed, because the rule decides what to trim.
    """
    log_columns = {
        "run_id": col("candidate").cast("bigint"),
        "round_no": lit(1),
        "update_id": col("party_id"),
    }
    materialized = materialize(updates.withColumns(log_columns), "updates")
    elements = sorted(
        _reduce(materialized, rule, MAX_ROUND_VALUES, MAX_TASK_VALUES).collect()
    )
    if len({element.run_id for element in elements}) < num_candidates:
        raise EmptyInputError("the round has no gradients")
    return np.array([element.gradient for element in elements]).reshape(
        num_candidates, -1
    )


def make_trimmed_mean_rule(trim: Fraction) -> ElementWise:
    """Build an element-wise mean rule that drops the ``trim`` fraction from each tail. Supports any round size."""

    def as_frames(updates: DataFrame) -> DataFrame:
        return trimmed_means(
            explode_gradients(updates), [*ROUND_KEYS, "pos"], trim
        ).toDF(*_ELEMENT_COLUMNS)

    return ElementWise(lambda updates: trimmed_mean(updates.gradients, trim), as_frames)


def make_clipped_mean_rule(radius: float) -> VectorWise:
    """Build a rule that averages gradients clipped to within ``radius`` of their median. Supports any round size.

    This is one step of centred clipping (Karimireddy et al., 2021). It equals the plain mean when nothing is clipped,
    and each of n gradients shifts the result at most ``radius / n`` from the median. Gradients at a non-finite distance
    contribute no shift.
    """
    if not radius > 0:
        raise ValueError("the radius must be positive")

    def in_memory(updates: RoundUpdates) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            centre = trimmed_mean(updates.gradients, MEDIAN_TRIM)
            deltas = updates.gradients - centre
            norms = np.linalg.norm(deltas, axis=1)
        is_finite = np.isfinite(norms)
        return centre + radius / np.maximum(norms[is_finite], radius) @ deltas[
            is_finite
        ] / len(deltas)

    def as_frames(updates: DataFrame) -> DataFrame:
        medians = materialize(
            trimmed_means(
                explode_gradients(updates), [*ROUND_KEYS, "pos"], MEDIAN_TRIM
            ),
            "medians",
        )
        centres = medians.groupBy(*ROUND_KEYS).agg(
            vectors.collect_vector(col("pos"), col("mean")).alias("centre")
        )
        delta = vectors.add_scaled(col("gradient"), col("centre"), -1.0)
        norm = col("length")
        deltas = join_lookup(updates, centres, ROUND_KEYS).select(
            *ROUND_KEYS, delta.alias("gradient")
        )
        elements = explode_gradients(
            deltas.withColumn("length", vectors.norm(col("gradient")))
        )
        clipped = when(
            vectors.is_finite(norm),
            col("value") * (radius / greatest(norm, lit(radius))),
        )
        shifts = elements.groupBy(*ROUND_KEYS, "pos").agg(
            avg(clipped.otherwise(0.0)).alias("pull")
        )
        result = medians.join(shifts, [*ROUND_KEYS, "pos"]).select(
            *ROUND_KEYS, "pos", col("mean") + col("pull"), "size"
        )
        return result.toDF(*_ELEMENT_COLUMNS)

    return VectorWise(in_memory, as_frames)


def make_sum_rule(
    sum_fn: RoundRule, finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> VectorWise:
    """Build a custom rule from sums over updates. Supports any round size without requiring DataFrame code.

    ``sum_fn`` must return a fixed-shape array for any subset of a round and be additive across disjoint subsets.
    ``finalize_fn`` converts the flattened totals to the gradient. Large rounds are pre-aggregated map-side.
    """

    def compute_flat_sums(updates: RoundUpdates) -> np.ndarray:
        return np.ravel(sum_fn(updates)).astype(float)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            rows, offsets = group_rows(batch, ROUND_KEYS)
            results = _apply_per_round(
                compute_flat_sums,
                rows["party_id"],
                rows["gradient"],
                rows["num_samples"],
                offsets,
            )
            keys = rows.select(ROUND_KEYS).take(offsets[:-1])
            counts = pa.array(np.diff(offsets), pa.int64())
            yield keys.append_column("num_updates", counts).append_column(
                "result", results
            )

    def finalize_totals(totals: pa.Array) -> pa.Array:
        return pa.array(
            [finalize_fn(total.copy()) for total in to_vectors(totals)],
            pa.list_(pa.float64()),
        )

    def as_frames(updates: DataFrame) -> DataFrame:
        elements = _explode_results(
            updates.drop("update_id").mapInArrow(compute_partial_sums, _RESULT_SCHEMA)
        )
        totals = (
            elements.groupBy(*ROUND_KEYS, "pos")
            .agg(F.sum("gradient"), F.sum("num_updates"))
            .toDF(*_ELEMENT_COLUMNS)
        )
        vector = vectors.collect_vector(col("pos"), col("gradient"))
        rounds = totals.groupBy(*ROUND_KEYS).agg(
            vector.alias("totals"), F.max("num_updates").alias("num_updates")
        )
        return _explode_results(
            rounds.withColumn(
                "result", arrow_udf(finalize_totals, "array<double>")("totals")
            )
        )

    return VectorWise(
        lambda updates: finalize_fn(compute_flat_sums(updates)), as_frames
    )


# Aggregation rules that are robust to a few outlier gradients.
MEDIAN = make_trimmed_mean_rule(MEDIAN_TRIM)
TRIMMED_MEAN = make_trimmed_mean_rule(Fraction(1, 10))
CLIPPED_MEAN = make_clipped_mean_rule(1.0)
# The majority sign at each position, or 0 on a tie (Bernstein et al., "signSGD", 2018).
MAJORITY_VOTE = make_sum_rule(
    lambda updates: np.sign(np.nan_to_num(updates.gradients)).sum(axis=0), np.sign
)


def _reduce(
    updates: DataFrame, rule: RoundRule, max_values: int, task_values: int
) -> DataFrame:
    projected = updates.select(
        *ROUND_KEYS, "update_id", "party_id", "gradient", "num_samples"
    )
    length = array_size("gradient")
    hot_keys = find_hot_keys(projected, ROUND_KEYS, max_values, size=length)
    if hot_keys is None:
        return _apply_rule(projected, rule)
    regular_updates, hot_updates = split_by_hot_keys(projected, hot_keys)

    size, width = col("size"), col("width")
    slice_width = (
        greatest(floor(max_values / size), lit(1)).cast("int")
        if isinstance(rule, ElementWise)
        else width
    )
    shapes = hot_updates.groupBy(*ROUND_KEYS).agg(
        count("*"), F.max(length), F.min(length)
    )
    uniform_shapes = shapes.toDF(*ROUND_KEYS, "size", "width", "shortest").filter(
        width == col("shortest")
    )
    fits_in_task = (
        lit(False)
        if isinstance(rule, VectorWise)
        else size * (slice_width + _UPDATE_OVERHEAD_VALUES) <= task_values
    )
    if (
        has_dataframe_impl := isinstance(rule, ElementWise | VectorWise)
        and rule.as_frames is not None
    ):
        fits_in_task &= size <= _MAX_SLICE_UPDATES
    plans = materialize(
        uniform_shapes.select(
            *ROUND_KEYS, slice_width.alias("span"), fits_in_task.alias("fits")
        ),
        "large-rounds",
    )
    planned_updates = join_lookup(hot_updates, plans, ROUND_KEYS)

    results = [
        _apply_rule(regular_updates, rule),
        _apply_to_slices(planned_updates.filter("fits"), rule),
    ]
    if not plans.filter(~col("fits")).isEmpty():
        if not has_dataframe_impl:
            raise TooLargeError(
                f"the rule would need more than {task_values} numbers of one round in memory"
            )
        results.append(
            rule.as_frames(planned_updates.filter(~col("fits")).drop("span", "fits"))
        )
    return concat(results)


def _apply_to_slices(planned_updates: DataFrame, rule: RoundRule) -> DataFrame:
    def reduce_slice(key: tuple[pa.Scalar, ...], updates: pa.Table) -> pa.Table:
        updates = updates.sort_by("update_id")
        party_ids, gradients, sample_counts = (
            updates[name].combine_chunks()
            for name in ("party_id", "part", "num_samples")
        )
        matrix = gradients.flatten().to_numpy().reshape(len(updates), -1)
        result = pa.array(
            rule(RoundUpdates(to_numpy(party_ids), matrix, sample_counts.to_numpy())),
            pa.float64(),
        )
        run_id, round_no, start = key
        constants = {
            "run_id": run_id,
            "round_no": round_no,
            "num_updates": len(updates),
        }
        columns = {
            name: pa.repeat(value, len(result)) for name, value in constants.items()
        }
        return pa.table(
            columns
            | {
                "pos": start.as_py() + np.arange(len(result), dtype=np.int32),
                "gradient": result,
            }
        )

    slice_starts = sequence(lit(0), array_size("gradient") - 1, "span")
    sliced = planned_updates.withColumn("first", explode(slice_starts))
    sliced = sliced.withColumn(
        "part", F.slice("gradient", col("first") + 1, "span")
    ).drop("gradient")
    schema = "run_id bigint, round_no int, pos int, gradient double, num_updates bigint"
    return sliced.groupBy(*ROUND_KEYS, "first").applyInArrow(reduce_slice, schema)


def _apply_per_round(
    rule: RoundRule,
    party_ids: pa.Array,
    gradients: pa.ListArray,
    sample_counts: pa.Array,
    offsets: np.ndarray,
) -> pa.ListArray:
    """Apply ``rule`` to each group of updates delimited by consecutive offsets."""
    party_ids, sample_counts = to_numpy(party_ids), sample_counts.to_numpy()
    values = gradients.values.to_numpy()
    starts = gradients.offsets.to_numpy()
    results = [
        rule(
            RoundUpdates(
                party_ids[lo:hi],
                values[starts[lo] : starts[hi]].reshape(hi - lo, -1),
                sample_counts[lo:hi],
            )
        )
        for lo, hi in pairwise(offsets)
    ]
    return pa.array(results, pa.list_(pa.float64()))


def _explode_results(results: DataFrame) -> DataFrame:
    return results.select(
        *ROUND_KEYS, posexplode("result").alias("pos", "gradient"), "num_updates"
    )


def _apply_rule(updates: DataFrame, rule: RoundRule) -> DataFrame:
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, *fields = batch["updates"].values.flatten()
            results = _apply_per_round(
                rule, *fields, batch["updates"].offsets.to_numpy()
            )
            yield batch.drop_columns("updates").append_column("result", results)

    update = struct("update_id", "party_id", "gradient", "num_samples")
    length = array_size("gradient")
    rounds = (
        updates.repartition(*ROUND_KEYS)
        .groupBy(*ROUND_KEYS)
        .agg(
            sort_array(collect_list(update)).alias("updates"),
            (F.min(length) == F.max(length)).alias("is_even"),
        )
        .filter("is_even")
        .select(
            *ROUND_KEYS,
            F.size("updates").cast("bigint").alias("num_updates"),
            "updates",
        )
    )
    return _explode_results(rounds.mapInArrow(reduce_batches, _RESULT_SCHEMA))
