"""Tests for the physical plan properties that keep queries fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from partyframe.federated.history import (
    plan_round_blocks,
    run_models,
    compute_trajectories,
)
from partyframe.federated.rosters import validate_and_deduplicate
from partyframe.federated.samples import filter_usable_samples
from partyframe.federated.statistics import estimate_feature_quantiles
from partyframe.operators import joins, skew
from partyframe.operators.counters import apply_calls_in_arrival_order, replay_calls
from partyframe.operators.joins import join_history, join_lookup
from partyframe.operators.skew import find_hot_keys, join_salted, split_by_hot_keys
from partyframe.plans import calls, files, scores, training, updates
from partyframe.sources.deliveries import parse_deliveries
from partyframe.sources.local import empty_frame
from partyframe.sources.tables import SCHEMAS, load_table
from partyframe.storage.tables import StoredTable
from tests.support import assert_same_rows, get_physical_plan, settings

NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def unstored_quantiles(spark, data_dir):
    return estimate_feature_quantiles(
        filter_usable_samples(load_table(spark, data_dir, "party_samples")), width=5
    )


NATIVE_QUERIES = [
    scores.prepared_score_summary,
    scores.sector_score_statistics,
    scores.approx_distinct_names,
    files.read_csv_scores,
    files.read_text_lines,
    calls.counter_final_values,
    updates.plain_gradient_mean,
    updates.party_gradient_divergence,
    updates.model_history_replay,
    updates.round_completeness_audit,
    training.noisy_linear_predictions,
    unstored_quantiles,
]


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 100_000, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop",
        get_physical_plan(query(spark, data_dir)),
    )


def test_score_filter_and_projection_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(scores.prepared_score_summary(spark, data_dir))
    assert "GreaterThanOrEqual(score,40)" in plan
    assert "ReadSchema: struct<party:string,score:bigint>" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        scores.top_five_scores(spark, data_dir)
    )
    assert "row_number(), 5, Partial" in get_physical_plan(
        scores.top_scores_per_party(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [calls.counter_final_values, updates.round_completeness_audit]
)
def test_retries_are_deduplicated_before_shuffle(spark, data_dir, query):
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        assert "row_number(), 1, Partial" in get_physical_plan(query(spark, data_dir))


def test_gradient_step_reads_only_first_round(spark, data_dir):
    assert "EqualTo(round_no,1)" in get_physical_plan(
        updates.gradient_step(spark, data_dir)
    )


def test_lookup_join_with_own_aggregate_splits_hot_key(spark, skewed):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    totals = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    with settings(spark, NO_BROADCAST_OR_COALESCING | small_partition_conf):
        assert max_partition_fraction(skewed.join(totals, "key")) > 0.5
        assert max_partition_fraction(join_lookup(skewed, totals, ["key"])) < 0.2


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed):
    totals = skewed.groupBy("key").count()
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        salted = join_salted(skewed, totals, ["key"], spread_by="id", limit=1000)
        assert max_partition_fraction(salted) < 0.35
        assert salted.toArrow().sort_by("id") == join_lookup(
            skewed, totals, ["key"]
        ).toArrow().sort_by("id")


def test_hot_keys_are_broadcast_only_within_key_limit(spark, skewed, monkeypatch):
    assert find_hot_keys(skewed, ["key"], limit=50_000) is None
    assert_same_rows(find_hot_keys(skewed, ["key"], limit=1000), [(0, 50)])
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        regular_df, hot_df = split_by_hot_keys(
            skewed, find_hot_keys(skewed, ["key"], limit=1)
        )
        assert "Broadcast" not in get_physical_plan(hot_df)
        assert (regular_df.count(), hot_df.count()) == (0, 100_000)


def test_history_join_never_broadcasts(spark):
    assert "Broadcast" not in get_physical_plan(
        join_history(spark.range(9), spark.range(1), ["id"], "left_anti")
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if "QueryStage" in node.nodeName():
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_batch_lookup_shuffle_size_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    batch = spark.range(0, 1000, 100)
    shuffle_counts = []
    for size in (1000, 10_000):
        table = StoredTable(spark, str(tmp_path / str(size)))
        for load in range(2):
            table.upsert(spark.range(size).withColumn("load", lit(load)), ["id"])
        shuffle_counts.append(count_shuffled_rows(table.read(matching=batch)))
    assert all(10 <= count <= 20 for count in shuffle_counts)
    assert "LessThanOrEqual(id,900)" in get_physical_plan(table.read(matching=batch))
    monkeypatch.setattr(joins, "MAX_RESTRICTING_KEYS", 5)
    assert_same_rows(
        table.read(matching=batch), [(row_id, 1) for row_id in range(0, 1000, 100)]
    )


def test_all_file_formats_are_read_in_one_scan(spark, data_dir):
    records = parse_deliveries(
        load_table(spark, data_dir, "party_files"), "name string"
    )
    for df in (records, files.delivery_health_report(spark, data_dir)):
        assert get_physical_plan(df).count("ReadSchema") == 1


def test_updates_are_validated_and_deduplicated_in_one_pass(spark, data_dir):
    validated = validate_and_deduplicate(
        *(
            load_table(spark, data_dir, name)
            for name in ("gradient_updates", "training_runs")
        )
    )
    assert (
        get_physical_plan(validated).count("gradient:array")
        == get_physical_plan(validated).count("row_number(), 1, Final")
        == 1
    )


def test_single_counter_calls_are_replayed_and_applied_across_partitions(spark):
    counter_calls = spark.range(60_000).selectExpr(
        "id AS call_id",
        "1L AS counter_id",
        "id * 100 AS seq",
        "'increment' AS method",
        "1L AS delta",
        "timestamp_ntz '2025-03-03' AS received_at",
    )
    empty_state = empty_frame(
        spark,
        "counter_id long, initial_value long, exact_value decimal(38,0), last_seq long",
    )
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        replayed = replay_calls(counter_calls, empty_state)
        applied = apply_calls_in_arrival_order(counter_calls, empty_state)
        assert max_partition_fraction(replayed) < 0.3
        assert max_partition_fraction(applied) < 0.3
        assert replayed.where("counter_value = call_id + 1").count() == 60_000
        assert applied.where("exact_value = call_id + 1").count() == 60_000


def test_long_training_run_is_replayed_across_partitions(spark):
    runs = spark.createDataFrame(
        [(1, None, 1, 2**31 - 1, 0.5, [7.0], None)], SCHEMAS["training_runs"]
    )
    round_numbers = spark.range(1, 60_000).where("id != 50001")
    rounds = round_numbers.selectExpr(
        "1L AS run_id", "int(id) AS round_no", "array(2D) AS gradient"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        steps = compute_trajectories(run_models(runs), rounds, plan_round_blocks(runs))
        assert max_partition_fraction(steps) < 0.3
        assert tuple(
            steps.selectExpr("count(*)", "bool_and(weight = 7 - round_no)").first()
        ) == (50_000, True)
