"""Queries that run user-defined Python functions. The functions also serve as examples of each interface."""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from partyframe.federated.models import get_serving_models
from partyframe.federated.reducers import MEDIAN, reduce_rounds
from partyframe.functions.integers import INT64_MAX
from partyframe.operators.counters import COUNTER_KEY, DEFAULT_DELTA, deduplicate_calls
from partyframe.operators.folds import Fold, Row, ParallelFoldSpec, fold_by_key
from partyframe.operators.joins import join_lookup
from partyframe.operators.scores import HIGH_SCORE, PASS_MARK, SCORE_COLUMNS
from partyframe.operators.user_functions import (
    filter_rows,
    map_batches,
    map_rows,
    map_with_shared,
)
from partyframe.plans.scores import load_scores
from partyframe.sources.generated import run_generator
from partyframe.sources.tables import load_table
from partyframe.storage.shared_values import share_table

# Above this total weight count, models are shared through files instead of being collected and broadcast.
MAX_SHARED_WEIGHTS = 1_000_000

_SCORE_SCHEMA = "row_id bigint, party string, name string, score bigint"
_LARGEST_ROOT = math.isqrt(INT64_MAX)


def add_exactly(a: int | None, b: int | None) -> int | None:
    """Row function that returns the exact sum, or None if either input is None."""
    return None if a is None or b is None else a + b


def user_row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum for each ``add`` task, even if it exceeds 64 bits."""
    add_tasks_df = (
        load_table(spark, data_dir, "task_calls")
        .where(col("func") == "add")
        .select("task_id", "a", "b")
    )
    return map_rows(add_tasks_df, add_exactly, ["a", "b"], "decimal(20,0)")


def is_high_score(row: Row) -> bool:
    """Row predicate that checks whether the score is at least ``HIGH_SCORE``."""
    return row["score"] is not None and row["score"] >= HIGH_SCORE


def user_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a raw score of at least 80."""
    return filter_rows(
        load_table(spark, data_dir, "party_scores"), is_high_score
    ).select(*SCORE_COLUMNS)


def features_of_arrays(batch: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Batch function that adds ``score_squared`` and ``passed`` to a dict of NumPy masked arrays."""
    in_range_scores = np.ma.masked_outside(
        batch["score"], -_LARGEST_ROOT, _LARGEST_ROOT
    )
    return batch | {
        "score_squared": in_range_scores * in_range_scores,
        "passed": np.ma.where(batch["score"] >= PASS_MARK, 1, 0),
    }


def user_batch_map_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its square and a 0/1 pass flag."""
    schema = f"{_SCORE_SCHEMA}, score_squared bigint, passed tinyint"
    return map_batches(
        load_scores(spark, data_dir), features_of_arrays, schema, "numpy"
    )


def features_of_frame(frame: pd.DataFrame) -> pd.DataFrame:
    """Batch function that adds ``score_squared`` and ``passed`` to a pandas DataFrame."""
    in_range_scores = frame["score"].where(
        frame["score"].between(-_LARGEST_ROOT, _LARGEST_ROOT)
    )
    return frame.assign(
        score_squared=in_range_scores * in_range_scores,
        passed=frame["score"].ge(PASS_MARK),
    )


def user_batch_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its square and a boolean pass flag."""
    schema = f"{_SCORE_SCHEMA}, score_squared bigint, passed boolean"
    return map_batches(
        load_scores(spark, data_dir), features_of_frame, schema, "pandas"
    )


def double_in_table(table: pa.Table) -> pa.Table:
    """Batch function that doubles ``score`` in an Arrow table, returning null on overflow."""
    score = table["score"]
    in_range = pc.and_(pc.greater_equal(score, -(2**62)), pc.less(score, 2**62))
    return table.drop_columns("score").append_column(
        "score", pc.if_else(in_range, pc.add(score, score), None)
    )


def user_batch_map_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each score."""
    return map_batches(
        load_scores(spark, data_dir), double_in_table, _SCORE_SCHEMA, "arrow"
    )


def score_samples(
    models: Mapping[int, tuple[int, np.ndarray]], samples: pa.Table
) -> pa.Table:
    """Batch function that scores samples using a shared mapping from feature width to model ID and weights."""
    features = samples["features"].combine_chunks()
    widths = features.value_lengths().fill_null(0).to_numpy()
    model_ids = np.ma.masked_all(len(samples), np.int64)
    predictions = np.ma.masked_all(len(samples), np.float64)
    for width in models.keys() & set(np.unique(widths).tolist()):
        indices = np.flatnonzero(widths == width)
        matrix = (
            features.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        model_id, weights = models[width]
        # Unlike a matrix product, a row-wise sum rounds identical rows the same way regardless of batch position.
        model_ids[indices[is_finite]], predictions[indices[is_finite]] = model_id, (
            matrix[is_finite] * weights
        ).sum(axis=1)
    return pa.table(
        {
            "sample_id": samples["sample_id"],
            "model_id": model_ids,
            "prediction": predictions,
        }
    )


def score_with_shared_models(
    samples: DataFrame,
    model_specs_df: DataFrame,
    score_fn: Callable[
        [Mapping[int, tuple[int, np.ndarray]], pa.Table], pa.Table
    ] = score_samples,
    max_weights: int = MAX_SHARED_WEIGHTS,
) -> DataFrame:
    """Apply ``score_fn`` to each batch of samples, passing all stored models keyed by width, regardless of size."""
    serving_df = get_serving_models(model_specs_df)
    if (serving_df.agg(F.sum("width")).first()[0] or 0) <= max_weights:
        models = {
            row["width"]: _parse_model(row)
            for row in serving_df.toArrow().sort_by("width").to_pylist()
        }
    else:
        models = share_table(serving_df, "width", _parse_model)
    schema = "sample_id bigint, model_id bigint, prediction double"
    return map_with_shared(
        samples.select("sample_id", "features"), score_fn, models, schema, "arrow"
    )


def _parse_model(model: Row) -> tuple[int, np.ndarray]:
    return model["model_id"], np.array(model["weights"])


def user_map_shared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample with the stored model that matches its feature width."""
    samples_df = load_table(spark, data_dir, "party_samples")
    model_specs_df = load_table(spark, data_dir, "model_specs")
    return score_with_shared_models(samples_df, model_specs_df)


def doubled_ids(
    count: int, start: int = 0, stop: int | None = None
) -> Iterator[dict[str, int]]:
    """Sliceable generator that yields each ID in ``range(count)[start:stop]`` with its doubled value."""
    for record_id in range(count)[start:stop]:
        yield {"id": record_id, "doubled": 2 * record_id}


def generator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one record per score for each party."""
    counts_df = load_scores(spark, data_dir).groupBy("party").count()
    return run_generator(
        counts_df, doubled_ids, ["count"], "id bigint, doubled bigint", length="count"
    )


class CounterState(NamedTuple):
    """State of a counter whose balance is floored at zero after each increment."""

    balance: int
    num_calls: int = 0
    times_floored: int = 0


def _get_increment(call: Row) -> int | None:
    if call["method"] != "increment":
        return None
    return DEFAULT_DELTA if call["delta"] is None else call["delta"]


def _apply_call(account: CounterState, call: Row) -> CounterState:
    balance, num_calls, times_floored = account
    delta = _get_increment(call)
    if delta is None:
        return CounterState(balance, num_calls + 1, times_floored)
    return CounterState(
        max(0, balance + delta), num_calls + 1, times_floored + (balance + delta < 0)
    )


def _summarize_calls(calls: Iterator[Row]) -> tuple[int, float]:
    """Reduce consecutive calls to ``(total, floor)``, which maps a balance ``b`` to ``max(b + total, floor)``."""
    total, floor = 0, -math.inf
    for delta in map(_get_increment, calls):
        if delta is not None:
            total = total + delta
            floor = max(0, floor + delta)
    return total, floor


def _apply_summary(account: CounterState, summary: tuple[int, float]) -> CounterState:
    total, floor = summary
    return CounterState(max(account.balance + total, floor))


def _merge_states(earlier: CounterState, later: CounterState) -> CounterState:
    return CounterState(
        later.balance,
        earlier.num_calls + later.num_calls,
        earlier.times_floored + later.times_floored,
    )


def _state_to_dict(account: CounterState) -> dict[str, Any]:
    return account._asdict() | {
        "balance": account.balance if account.balance <= INT64_MAX else None
    }


FLOORED_BALANCE = Fold(
    start=lambda first_call: CounterState(first_call["initial_value"] or 0),
    step=_apply_call,
    finish=_state_to_dict,
    schema="balance bigint, num_calls bigint, times_floored bigint",
    shortcut=ParallelFoldSpec(_summarize_calls, _apply_summary, _merge_states),
)


def user_fold_by_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final balance of each counter that has calls, flooring it at zero after each increment."""
    calls_df = deduplicate_calls(load_table(spark, data_dir, "counter_calls")).select(
        "counter_id", "seq", "method", "delta"
    )
    initial_values_df = load_table(spark, data_dir, "counters").select(
        "counter_id", "initial_value"
    )
    return fold_by_key(
        join_lookup(calls_df, initial_values_df, COUNTER_KEY, "left"),
        COUNTER_KEY,
        ["seq"],
        FLOORED_BALANCE,
    )


def user_round_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise median of each round's gradients."""
    return reduce_rounds(load_table(spark, data_dir, "gradient_updates"), MEDIAN)
