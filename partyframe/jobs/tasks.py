"""Run batches of stateless tasks and store one result per task."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from partyframe.operators.joins import join_history, join_lookup
from partyframe.operators.tasks import (
    evaluate_arithmetic_tasks,
    evaluate_array_tasks,
    compute_array_totals,
)
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable

log = logging.getLogger(__name__)


def run_arithmetic(spark: SparkSession, tasks: str, output: str) -> DataFrame:
    """Evaluate the arithmetic tasks.

    Appends results for tasks that are not yet in the ``results`` table, and returns that table.
    """
    tasks_df = read_validated_table(
        spark, tasks, "task_calls", ["task_id", "func", "a", "b"]
    )
    evaluated_df = evaluate_arithmetic_tasks(tasks_df)
    results_table = StoredTable(spark, output, "results")
    existing_df = results_table.read(
        or_empty=evaluated_df.schema, matching=tasks_df.select("task_id")
    )
    results_table.append(
        join_history(evaluated_df, existing_df, ["task_id"], "left_anti"),
        order=["task_id"],
    )
    return results_table.read()


def run_arrays(
    spark: SparkSession, tasks: str, objects: str, chunks: str, output: str
) -> DataFrame:
    """Evaluate the tasks that operate on shared arrays.

    Upserts new and changed rows into the ``results`` table and returns it, so a task with a late-arriving object is
    corrected by the next run. Overwrites the ``unknown_objects`` table with the tasks that reference a missing object.
    """
    totals_df = compute_array_totals(
        read_validated_table(spark, objects, "shared_objects", ["object_id"]),
        read_validated_table(spark, chunks, "array_chunks"),
    )
    tasks_df = read_validated_table(
        spark, tasks, "task_calls", ["task_id", "func", "object_id", "multiplier"]
    )
    evaluated_df = evaluate_array_tasks(tasks_df, totals_df)
    results_table = StoredTable(spark, output, "results")
    existing_df = results_table.read(
        or_empty=evaluated_df.schema, matching=tasks_df.select("task_id")
    )
    results_table.upsert(
        join_lookup(
            evaluated_df, existing_df.hint("merge"), evaluated_df.columns, "left_anti"
        ),
        ["task_id"],
    )

    results_df = results_table.read()
    observation = Observation()
    unmatched_df = results_df.filter(
        ~col("is_known") & col("object_id").isNotNull()
    ).select("task_id", "object_id")
    StoredTable(spark, output, "unknown_objects").replace(
        unmatched_df.observe(observation, count("*").alias("tasks"))
    )
    if observation.get["tasks"]:
        log.warning("%d tasks name an unknown object", observation.get["tasks"])
    return results_df.drop("is_known")
