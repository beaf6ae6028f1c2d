"""DataFrames generated on executors: ranges, tensors, user-defined generator output and synthetic party samples."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.arrow import (
    to_struct_type,
    coalesce_batches,
    records_to_batches,
    prepend_repeated_row,
    to_records,
)
from partyframe.session import parallelism

DEFAULT_PARTY_WIDTH = 10
DEFAULT_PARTY_SIZE = 1000

RANGE_ROWS_PER_TASK = 10_000_000
MIN_SLICE_ROWS = 10_000
MAX_SLICES = 100_000
VALUES_PER_DRAW = 10_000


def range_rows(spark: SparkSession, count: int) -> DataFrame:
    """Return the integers from 0 to ``count - 1`` in an ``id`` column."""
    return spark.range(
        0, count, numPartitions=max(parallelism(spark), count // RANGE_ROWS_PER_TASK)
    )


def range_tensors(spark: SparkSession, count: int, shape: Sequence[int]) -> DataFrame:
    """Return a tensor of ``shape`` for each ``id`` below ``count``, filled with the id and flattened into ``data``."""
    if any(length < 0 for length in shape):
        raise ValueError(f"an axis cannot have a negative length: {tuple(shape)}")
    return range_rows(spark, count).withColumns(
        {
            "shape": lit(list(shape)).cast("array<int>"),
            "data": array_repeat("id", math.prod(shape)),
        }
    )


def run_generator(
    df: DataFrame,
    generator: Callable[..., Iterable[Mapping[str, Any]]],
    arg_columns: Sequence[str],
    schema: StructType | str,
    length: str | None = None,
) -> DataFrame:
    """Call ``generator`` with each row's ``arg_columns`` values and add the row's other columns to its records.

    Records are streamed, so a generator may yield any number. If ``length`` names a column holding the record count,
    the generator must also accept ``start`` and ``stop`` keyword arguments and yield only that slice, which lets a
    large output be generated by many tasks in parallel.
    """
    passthrough_columns = [
        name for name in df.columns if name not in (*arg_columns, length)
    ]
    schema = to_struct_type(schema)
    record_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(to_records(batch)):
                bounds = (
                    {"start": row["_start"], "stop": row["_stop"]} if length else {}
                )
                records = generator(*(row[name] for name in arg_columns), **bounds)
                for chunk in records_to_batches(records, record_schema):
                    yield prepend_repeated_row(
                        batch.select(passthrough_columns), index, beside=chunk
                    )

    repartitioned = (
        _split_into_slices(df, length)
        if length
        else df.repartition(parallelism(df.sparkSession))
    )
    output_schema = StructType([*df.select(*passthrough_columns).schema, *schema])
    return repartitioned.mapInArrow(
        lambda batches: coalesce_batches(generate_batches(batches)), output_schema
    )


def generate_samples(parties: DataFrame, seed: int = 0) -> DataFrame:
    """Generate ``num_samples`` rows (1000 if null) of ``dim`` standard normal features (10 if null) for each party.

    Samples are generated in slices, each with an RNG seeded from ``seed``, the party id and the slice's start offset.
    This keeps reruns and task retries deterministic and spreads a large party across many tasks.
    """

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spec in chain.from_iterable(map(to_records, batches)):
            rng = np.random.default_rng(
                [seed % 2**64, spec["stream"] % 2**64, spec["_start"]]
            )
            dim = spec["dim"]
            rows_per_chunk = max(1, VALUES_PER_DRAW // dim)
            for start in range(spec["_start"], spec["_stop"], rows_per_chunk):
                values = rng.standard_normal(
                    min(rows_per_chunk, spec["_stop"] - start) * dim
                )
                row = {
                    "party_id": [spec["party_id"]],
                    "first": [start],
                    "dim": [dim],
                    "values": [values],
                }
                yield pa.record_batch(row)

    party_specs = parties.select(
        "party_id",
        xxhash64("party_id").alias("stream"),
        coalesce("num_samples", lit(DEFAULT_PARTY_SIZE)).alias("num_samples"),
        coalesce("dim", lit(DEFAULT_PARTY_WIDTH)).alias("dim"),
    ).where(col("dim") > 0)
    # Send values from Python as large arrays and explode them in the JVM, which is much cheaper than sending each row.
    chunk_schema = "party_id string, first bigint, dim bigint, values array<double>"
    chunks = _split_into_slices(party_specs, "num_samples").mapInArrow(
        generate_chunks, chunk_schema
    )
    dim, row = col("dim").cast("int"), col("row")
    return chunks.withColumn(
        "row", explode(sequence(lit(0), (size("values") / dim).cast("int") - 1))
    ).select(
        "party_id",
        (col("first") + row).alias("sample_no"),
        dim.alias("dim"),
        F.slice("values", row * dim + 1, dim).alias("features"),
    )


def _split_into_slices(df: DataFrame, length: str) -> DataFrame:
    """Split each row's ``range(length)`` into ``[_start, _stop)`` slices and repartition them across all cores."""
    total_rows = col(length).cast("bigint")
    rows_per_slice = greatest(lit(MIN_SLICE_ROWS), ceil(total_rows / MAX_SLICES))
    return (
        df.where(total_rows > 0)
        .withColumn("_start", explode(sequence(lit(0), total_rows - 1, rows_per_slice)))
        .withColumn("_stop", least(col("_start") + rows_per_slice, total_rows))
        .repartition(parallelism(df.sparkSession))
    )
