import hashlib
import math
import os
import uuid
from datetime import date, datetime
from decimal import Decimal
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand, transform

from partyframe.errors import TooLargeError
from partyframe.federated.reducers import MEDIAN, TRIMMED_MEAN, reduce_rounds
from partyframe.operators.counters import deduplicate_calls
from partyframe.operators.folds import Fold, ParallelFoldSpec, fold_by_key
from partyframe.operators.user_functions import (
    filter_rows,
    map_batches,
    map_rows,
    map_with_shared,
)
from partyframe.plans import updates_sql, user_functions_sql
from partyframe.plans.user_functions import (
    FLOORED_BALANCE,
    score_samples,
    score_with_shared_models,
)
from partyframe.sources.tables import SCHEMAS, load_table
from partyframe.storage import shared_values
from partyframe.storage.shared_values import share_table
from tests.support import (
    INT64_MAX,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)

MIXED_SCHEMA = (
    "n bigint, x double, ok boolean, text string, raw binary, list array<bigint>, at timestamp_ntz, day date, "
    "price decimal(6,2), zoned timestamp"
)
NOON = datetime(2025, 3, 9, 12)
MIXED_ROWS = [
    (
        INT64_MAX,
        math.nan,
        True,
        "",
        b"\0",
        [INT64_MAX, None],
        NOON,
        date(2025, 3, 9),
        Decimal("1.50"),
        NOON,
    ),
    (None,) * 10,
]


@pytest.fixture
def mixed(spark):
    return spark.createDataFrame(MIXED_ROWS, MIXED_SCHEMA).coalesce(1)


@pytest.mark.parametrize("batch_format", ["numpy", "pandas", "arrow"])
@pytest.mark.parametrize("batch_size", ["1", "100"])
def test_map_batches_preserves_values_exactly(spark, mixed, batch_format, batch_size):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        assert_same_rows(
            map_batches(mixed, lambda batch: batch, MIXED_SCHEMA, batch_format),
            MIXED_ROWS,
        )


def test_numpy_batches_are_writable_and_allow_new_columns(spark):
    def transform_batch(batch):
        batch["id"] *= 3
        return {"odd": (batch["id"] % 2 == 1).astype(np.int8), **batch}

    assert_same_rows(
        map_batches(spark.range(3), transform_batch, "id bigint, odd tinyint"),
        [(0, 0), (3, 1), (6, 0)],
    )


def test_row_functions_receive_native_python_values(mixed):
    types_df = map_rows(
        mixed,
        lambda *args: [type(arg).__name__ for arg in args],
        mixed.columns,
        "array<string>",
    )
    assert_same_rows(
        types_df.select("result"),
        [([type(value).__name__ for value in row],) for row in MIXED_ROWS],
    )
    max_value = INT64_MAX
    assert_same_rows(
        filter_rows(mixed, lambda row: row["n"] == max_value), MIXED_ROWS[:1]
    )


def test_setup_runs_once_per_partition(spark):
    def setup(shared):
        return {"offset": shared["offset"], "batches": 0}

    def add_batch_number(context, batch):
        context["batches"] += 1
        return {"id": batch["id"] + context["offset"], "batch": [context["batches"]]}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        partitioned_df = spark.range(0, 4, 1, 2)
        result_df = map_with_shared(
            partitioned_df,
            add_batch_number,
            {"offset": 10},
            "id long, batch int",
            setup=setup,
        )
        assert_same_rows(result_df, [(10, 1), (11, 2), (12, 1), (13, 2)])


@pytest.mark.parametrize("max_bytes", [1000, 10**8])
def test_shared_value_is_fully_loaded_once_per_worker_regardless_of_size(
    spark, max_bytes
):
    def summarize_shared_value(shared, batch):
        load_id = shared.setdefault("load", uuid.uuid4().hex)
        return {
            "total": [shared["numbers"].sum()],
            "worker": [os.getpid()],
            "load": [load_id],
        }

    df = spark.range(24, numPartitions=24)
    shared = {"numbers": np.arange(10**6)}
    schema = "total long, worker long, load string"
    rows = map_with_shared(
        df, summarize_shared_value, shared, schema, max_bytes=max_bytes
    ).collect()
    assert [row.total for row in rows] == [sum(range(10**6))] * 24
    assert len({row.load for row in rows}) == len({row.worker for row in rows})


def test_shared_table_is_a_mapping_that_reads_one_row_group_per_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_values, "ROW_GROUP_BYTES", 2000)
    df = spark.range(0, 3000, 3).selectExpr("sha2(string(id), 256) AS text", "id")
    mapping = share_table(df, "id", itemgetter("text"))
    assert mapping[999] == hashlib.sha256(b"999").hexdigest() and -1 not in mapping
    assert len(mapping._groups) > 10 and mapping._held.cache_info().misses == 1
    assert list(mapping.items()) == sorted((row.id, row.text) for row in df.collect())
    assert len(mapping) == 1000 and 1000 not in mapping and "other" not in mapping


def test_custom_scorer_receives_all_models_without_a_join_regardless_of_size(spark):
    def summarize_models(models, batch):
        total = sum(weights.sum() for _, weights in models.values())
        return pa.table(
            {
                "sample_id": batch["sample_id"],
                "model_id": [len(models)],
                "prediction": [total],
            }
        )

    samples_df = spark.createDataFrame(
        [(1, [1.0])], "sample_id bigint, features array<double>"
    )
    specs_df = spark.createDataFrame(
        [(n, None, None, None, [0.5] * n) for n in range(1, 5)], SCHEMAS["model_specs"]
    )
    for limit in (0, 10**6):
        scored_df = score_with_shared_models(
            samples_df, specs_df, summarize_models, limit
        )
        assert_same_rows(scored_df, [(1, 4, 5.0)])
        assert "Join" not in get_physical_plan(scored_df)


def test_models_too_large_to_broadcast_are_read_from_files(spark, awkward_dir):
    samples_df, specs_df = (
        load_table(spark, awkward_dir, name)
        for name in ("party_samples", "model_specs")
    )
    scored_df = score_with_shared_models(samples_df, specs_df, max_weights=0)
    assert_matches_sql(scored_df, user_functions_sql.PREDICTIONS_BY_WIDTH, awkward_dir)


def test_custom_scorer_runs_with_broadcast_and_file_backed_models(spark, awkward_dir):
    def score_with_squared_weights(models, batch):
        return score_samples(
            {
                width: (model_id, weights**2)
                for width, (model_id, weights) in models.items()
            },
            batch,
        )

    samples_df, specs_df = (
        load_table(spark, awkward_dir, name)
        for name in ("party_samples", "model_specs")
    )
    squared_df = specs_df.withColumn(
        "initial_weights", transform("initial_weights", lambda weight: weight * weight)
    )
    expected = score_with_shared_models(samples_df, squared_df).collect()
    for limit in (0, 10**6):
        assert_same_rows(
            score_with_shared_models(
                samples_df, specs_df, score_with_squared_weights, limit
            ),
            expected,
        )


@pytest.mark.parametrize(
    "shortcut",
    [None, ParallelFoldSpec(lambda rows: None, lambda acc, _: "", lambda a, b: a + b)],
)
def test_fold_processes_rows_in_order_within_each_key(spark, shortcut):
    df = (
        spark.range(26)
        .selectExpr("nullif(id % 2, 0) AS key", "id", "char(97 + id) AS letter")
        .orderBy(rand(1))
    )
    concat_fold = Fold(
        start=lambda first_row: ">",
        step=lambda acc, row: acc + row["letter"],
        finish=lambda acc: {"text": acc},
        schema="text string",
        shortcut=shortcut,
    )
    folded_df = fold_by_key(df, ["key"], ["id"], concat_fold, hot_rows=5)
    assert_same_rows(folded_df, [(None, ">acegikmoqsuwy"), (1, ">bdfhjlnprtvxz")])


def test_floored_balances_are_unchanged_when_counters_are_split_across_tasks(
    spark, awkward_dir
):
    calls_df = deduplicate_calls(load_table(spark, awkward_dir, "counter_calls"))
    calls_df = calls_df.join(
        load_table(spark, awkward_dir, "counters"), "counter_id", "left"
    )
    folded_df = fold_by_key(
        calls_df, ["counter_id"], ["seq"], FLOORED_BALANCE, hot_rows=20
    )
    assert_matches_sql(folded_df, user_functions_sql.FLOORED_BALANCES, awkward_dir)


def test_reducer_receives_party_ids_gradients_and_sample_counts(spark, awkward_dir):
    def weighted_mean(updates):
        assert len(updates.party_ids) == len(updates.gradients)
        return np.average(
            updates.gradients, axis=0, weights=updates.num_samples.astype(float)
        )

    reduced_df = reduce_rounds(
        load_table(spark, awkward_dir, "gradient_updates"), weighted_mean
    )
    assert_matches_sql(reduced_df, updates_sql.WEIGHTED_MEANS, awkward_dir)


@pytest.mark.parametrize("task_values", [30, 10**6])
def test_medians_are_unchanged_when_sliced_or_over_task_size_limit(
    spark, awkward_dir, task_values
):
    medians_df = reduce_rounds(
        load_table(spark, awkward_dir, "gradient_updates"), MEDIAN, 8, task_values
    )
    assert_matches_sql(medians_df, user_functions_sql.ROUND_MEDIANS, awkward_dir)


def test_custom_reducer_handles_large_round(spark):
    def select_max_norm(updates):
        return updates.gradients[np.linalg.norm(updates.gradients, axis=1).argmax()]

    gradients = np.random.default_rng(0).normal(size=(500, 2048))
    updates_df = spark.createDataFrame(
        pa.table({"update_id": range(500), "gradient": list(gradients)})
    )
    updates_df = updates_df.selectExpr(
        "*", "1L AS run_id", "1 AS round_no", "'p' AS party_id", "1L AS num_samples"
    )
    trimmed = np.sort(gradients, axis=0)[50:450].mean(axis=0)
    max_norm = gradients[(gradients**2).sum(axis=1).argmax()]
    for rule, expected in ((TRIMMED_MEAN, trimmed), (select_max_norm, max_norm)):
        assert_same_rows(
            reduce_rounds(updates_df, rule),
            [(1, 1, *item, 500) for item in enumerate(expected.tolist())],
        )
    with pytest.raises(TooLargeError):
        reduce_rounds(updates_df, select_max_norm, task_values=10**6)
