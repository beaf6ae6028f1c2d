"""Evaluate stateless tasks with column expressions. Each task row holds a function name and its arguments.

Resubmitted tasks appear as duplicate rows and are deduplicated before evaluation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    try_add,
    try_multiply,
    when,
)

from partyframe.functions.labels import short_id, worker_label
from partyframe.operators.joins import join_lookup

ARITHMETIC_FUNCS = ("add", "square", "double_square")
ARRAY_FUNCS = ("scaled_sum", "count_offset")


def evaluate_arithmetic_tasks(tasks: DataFrame) -> DataFrame:
    """Evaluate ``add`` (a + b), ``square`` (a * a) and ``double_square`` (2 * a * a) tasks.

    An invalid task does not fail the job: its ``result`` is null and its ``status`` is ``missing_argument`` or
    ``overflow`` rather than ``ok``.
    """
    func, a, b = col("func"), col("a"), col("b")
    square = try_multiply(a, a)
    result = (
        when(func == "add", try_add(a, b))
        .when(func == "square", square)
        .when(func == "double_square", try_multiply(square, lit(2)))
    )
    status = (
        when(a.isNull() | ((func == "add") & b.isNull()), "missing_argument")
        .when(col("result").isNull(), "overflow")
        .otherwise("ok")
    )
    calls = _select_distinct_tasks(tasks, ARITHMETIC_FUNCS, "a", "b")
    return calls.withColumn("result", result).select(
        "task_id", "func", "result", status.alias("status")
    )


def evaluate_work_tasks(tasks: DataFrame) -> DataFrame:
    """Evaluate ``work`` tasks, returning a ``label`` naming the worker and its input, and a short ``node_prefix``."""
    return _select_distinct_tasks(tasks, ("work",), "a", "worker_id", "node_id").select(
        "task_id",
        worker_label(col("worker_id"), col("a")).alias("label"),
        short_id(col("node_id")).alias("node_prefix"),
    )


def compute_array_totals(objects: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the array ``length`` and ``total`` for each object in ``objects``. Nulls count toward the length only.

    Each chunk is reduced to its length and sum map-side, so array elements are never shuffled.
    """
    chunk_totals = chunks.select(
        "object_id",
        "chunk_no",
        array_size("vals").alias("length"),
        aggregate("vals", lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0))).alias(
            "total"
        ),
    ).dropDuplicates(["object_id", "chunk_no"])
    zeros = objects.select(
        "object_id",
        lit(0).alias("length"),
        lit(0.0).alias("total"),
        lit(1).alias("listed"),
    )
    by_object = chunk_totals.unionByName(zeros, allowMissingColumns=True).groupBy(
        "object_id"
    )
    totals = by_object.agg(
        *(F.sum(name).alias(name) for name in ("length", "total", "listed"))
    )
    return totals.filter(col("listed") > 0).drop("listed")


def evaluate_array_tasks(tasks: DataFrame, totals: DataFrame) -> DataFrame:
    """Evaluate ``scaled_sum`` (array sum times ``multiplier``) and ``count_offset`` (array length plus ``task_id``).

    ``totals`` comes from :func:`compute_array_totals`, so each array is summed once however many tasks reference it.
    For a null or unknown ``object_id``, both results are null and ``is_known`` is false.
    """
    func = col("func")
    calls = _select_distinct_tasks(tasks, ARRAY_FUNCS, "object_id", "multiplier")
    return join_lookup(calls, totals, ["object_id"], "left").select(
        "task_id",
        "func",
        "object_id",
        when(func == "scaled_sum", col("total") * col("multiplier")).alias(
            "scaled_sum"
        ),
        when(func == "count_offset", try_add("length", "task_id")).alias(
            "count_offset"
        ),
        col("length").isNotNull().alias("is_known"),
    )


def _select_distinct_tasks(
    tasks: DataFrame, funcs: tuple[str, ...], *arg_columns: str
) -> DataFrame:
    return (
        tasks.filter(col("func").isin(*funcs))
        .select("task_id", "func", *arg_columns)
        .distinct()
    )
