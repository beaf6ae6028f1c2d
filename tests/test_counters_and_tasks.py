from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from partyframe.jobs import counter_replay, counter_state, tasks
from partyframe.operators.counters import (
    apply_calls_in_arrival_order,
    final_values,
    replay_calls,
)
from partyframe.operators.loads import split_into_loads
from partyframe.operators.running import position_blocks, with_running_aggregate
from partyframe.plans import calls_sql, streams_sql
from partyframe.sources.tables import SCHEMAS, load_table, table_path
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.support import INT64_MAX, assert_matches_sql, assert_same_rows


def make_increments_df(spark, deltas, day=5):
    rows = [
        (seq, 1, seq, "increment", delta, datetime(2025, 3, day))
        for seq, delta in enumerate(deltas)
    ]
    return spark.createDataFrame(rows, SCHEMAS["counter_calls"])


def make_counter_df(spark, initial_value):
    return spark.createDataFrame([(1, None, initial_value)], SCHEMAS["counters"])


@pytest.mark.parametrize(
    ("start", "deltas", "values"),
    [
        (None, [1, 2, 3, 4, 5], [1, 3, 6, 10, 15]),
        (10, [None, 2, 3], [11, 13, 16]),
        (INT64_MAX, [1, INT64_MAX, -INT64_MAX, -2], [None, None, None, INT64_MAX - 1]),
    ],
)
def test_replay_returns_counter_value_after_each_call(spark, start, deltas, values):
    calls_df = make_increments_df(spark, deltas)
    counters_df = make_counter_df(spark, start)
    assert_same_rows(
        replay_calls(calls_df, counters_df).select("seq", "counter_value"),
        enumerate(values),
    )
    assert_same_rows(
        final_values(calls_df, counters_df), [(1, values[-1], len(deltas))]
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_blockwise_running_aggregate_matches_window_function(spark, aggregate):
    df = spark.range(-1500, 1500).selectExpr(
        "id % 2 AS key", "id * id * id * id * id AS at", "hash(id) % 99 AS v"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("before", aggregate("v").over(preceding_window)).collect()
    assert_same_rows(
        with_running_aggregate(
            df, aggregate, "v", ["key"], ["at"], position_blocks("at")
        ),
        expected,
    )


def test_arrival_order_results_match_sql_when_hot_keys_are_split(spark, awkward_dir):
    states_df = load_table(spark, awkward_dir, "counters").selectExpr(
        "counter_id",
        "CAST(initial_value AS decimal(38, 0)) AS exact_value",
        "bigint(NULL) AS last_seq",
    )
    results_df = apply_calls_in_arrival_order(
        load_table(spark, awkward_dir, "counter_calls"), states_df, hot_rows=25
    ).selectExpr(
        "call_id",
        "counter_id",
        "seq",
        "applied",
        "TRY_CAST(exact_value AS bigint) AS counter_value",
    )
    assert_matches_sql(results_df, streams_sql.ARRIVAL_ORDER_RESULTS, awkward_dir)


def test_replay_job_stores_final_counter_values(spark, awkward_dir, output):
    counter_replay.run(
        spark,
        table_path(awkward_dir, "counter_calls"),
        table_path(awkward_dir, "counters"),
        output,
    )
    assert_matches_sql(
        StoredTable(spark, output, "final_values").read(),
        calls_sql.FINAL_COUNTER_VALUES,
        awkward_dir,
    )


def test_counter_loads_recover_from_interruption_and_are_idempotent(
    spark, awkward_dir, output, stop_at_commit
):
    counters_df = load_table(spark, awkward_dir, "counters")
    loads = split_into_loads(
        load_table(spark, awkward_dir, "counter_calls"), "received_at", 4
    )
    counter_state.apply_load(loads[0], counters_df, output, 0)
    values_after_first_load = counter_state.read_values(spark, output).collect()

    with stop_at_commit("values", 1):
        counter_state.apply_load(loads[1], counters_df, output, 1)
    assert_same_rows(counter_state.read_values(spark, output), values_after_first_load)
    with pytest.raises(ValueError, match="load 1 was interrupted"):
        counter_state.apply_load(loads[2], counters_df, output, 2)

    for load_no, load_df in enumerate([*loads, loads[1]]):
        counter_state.apply_load(load_df, counters_df, output, load_no)
    assert_matches_sql(
        counter_state.read_values(spark, output), calls_sql.COUNTER_STATES, awkward_dir
    )


def test_out_of_order_load_raises(spark, output):
    counter_state.apply_load(
        make_increments_df(spark, [5], day=6), make_counter_df(spark, 0), output, 0
    )
    with pytest.raises(PySparkException, match="earlier copy"):
        counter_state.apply_load(
            make_increments_df(spark, [7], day=5), make_counter_df(spark, 0), output, 1
        )


def test_rerun_adds_only_new_tasks(spark, tmp_path, output):
    first_batch = [
        (1, "add", 10, 20),
        (1, "add", 10, 20),
        (2, "square", INT64_MAX),
        (3, "add", 1, None),
    ]
    tasks.run_arithmetic(
        spark, write_table(tmp_path, "task_calls", first_batch), output
    )
    second_batch = [*first_batch, (4, "double_square", -3)]
    results_df = tasks.run_arithmetic(
        spark, write_table(tmp_path, "task_calls", second_batch), output
    )
    assert_same_rows(
        results_df.drop("func"),
        [
            (1, 30, "ok"),
            (2, None, "overflow"),
            (3, None, "missing_argument"),
            (4, 18, "ok"),
        ],
    )


def test_tasks_on_unknown_array_are_reported_and_resolved_when_it_arrives(
    spark, tmp_path, output
):
    rows = [
        (1, "scaled_sum", None, None, 7, 3.0),
        (2, "count_offset", None, None, 8),
        (3, "count_offset"),
    ]
    calls_path = write_table(tmp_path, "task_calls", rows)
    chunks_path = write_table(
        tmp_path,
        "array_chunks",
        [(7, 0, [1.0, None]), (7, 0, [1.0, None]), (7, 1, [0.5])],
    )

    def run_job(*object_ids):
        objects_path = write_table(tmp_path, "shared_objects", zip(object_ids))
        return tasks.run_arrays(
            spark, calls_path, objects_path, chunks_path, output
        ).drop("func", "object_id")

    assert_same_rows(run_job(7), [(1, 4.5, None), (2, None, None), (3, None, None)])
    assert_same_rows(StoredTable(spark, output, "unknown_objects").read(), [(2, 8)])
    assert_same_rows(run_job(7, 8), [(1, 4.5, None), (2, None, 2), (3, None, None)])
    results_table = StoredTable(spark, output, "results")
    assert run_job(7, 8).count() == 3 and results_table.versions() == [0, 1]
    assert spark.read.parquet(results_table.folders()[-1]).count() == 1
