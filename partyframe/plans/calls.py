"""Queries over stateless task calls and counter calls."""

from pyspark.sql import DataFrame, SparkSession

from partyframe.jobs import counter_replay, counter_state, tasks
from partyframe.operators.counters import deduplicate_calls, final_values
from partyframe.operators.loads import split_into_loads
from partyframe.operators.tasks import evaluate_work_tasks
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.workspace import create_working_folder


def task_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arithmetic task job and return each task's result or failure status."""
    return tasks.run_arithmetic(
        spark, table_path(data_dir, "task_calls"), create_working_folder(spark, "tasks")
    )


def shared_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the array task job and return the result of each task on a shared array."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("task_calls", "shared_objects", "array_chunks")
    ]
    return tasks.run_arrays(
        spark, *input_paths, create_working_folder(spark, "array-tasks")
    )


def format_worker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker label and node prefix for each ``work`` task."""
    return evaluate_work_tasks(load_table(spark, data_dir, "task_calls"))


def counter_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replay job and return the counter value after each deduplicated call."""
    input_paths = [table_path(data_dir, name) for name in ("counter_calls", "counters")]
    results = counter_replay.run(
        spark, *input_paths, create_working_folder(spark, "replay")
    )
    return results.select("counter_id", "seq", "call_id", "counter_value")


def counter_final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each counter, including counters with no calls."""
    calls = deduplicate_calls(load_table(spark, data_dir, "counter_calls"))
    return final_values(calls, load_table(spark, data_dir, "counters"))


def counter_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental load of calls into the counter state table and return the counter values."""
    output_dir = create_working_folder(spark, "counter-state")
    counters = load_table(spark, data_dir, "counters")
    for load_no, load_df in enumerate(
        split_into_loads(load_table(spark, data_dir, "counter_calls"), "received_at")
    ):
        counter_state.apply_load(load_df, counters, output_dir, load_no)
    return counter_state.read_values(spark, output_dir)
