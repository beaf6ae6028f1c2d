"""Input table schemas and helpers for reading regular files with Spark's native readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from partyframe.arrow import to_struct_type
from partyframe.errors import SchemaMismatchError
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable

SCHEMAS = {
    "parties": "party_id string, sector string, num_samples bigint, dim int",
    "party_scores": (
        "row_id bigint, party string, name string, score bigint, scored_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "party_samples": (
        "sample_id bigint, party_id string, features array<double>, label double, collected_at timestamp_ntz"
    ),
    "party_files": "path string, party_id string, modified_at timestamp_ntz, content binary",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "model_specs": "model_id bigint, dim int, num_rounds int, learning_rate double, initial_weights array<double>",
    "training_runs": (
        "run_id bigint, started_at timestamp_ntz, dim int, num_rounds int, learning_rate double, "
        "initial_weights array<double>, roster array<string>"
    ),
    "gradient_updates": (
        "update_id bigint, run_id bigint, round_no int, party_id string, gradient array<double>, num_samples bigint, "
        "sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "counters": "counter_id bigint, party_id string, initial_value bigint",
    "counter_calls": (
        "call_id bigint, counter_id bigint, seq bigint, method string, delta bigint, received_at timestamp_ntz"
    ),
    "shared_objects": (
        "object_id bigint, stored_at timestamp_ntz, payload struct<numbers: array<bigint>, tags: array<string>, "
        "attrs: array<struct<key: string, value: string>>, scalar: bigint>"
    ),
    "array_chunks": "object_id bigint, chunk_no bigint, vals array<double>",
    "task_calls": (
        "task_id bigint, func string, a bigint, b bigint, object_id bigint, multiplier double, worker_id bigint, "
        "node_id string, submitted_at timestamp_ntz"
    ),
}

# (stored type, declared type) pairs that the Parquet reader converts losslessly.
_LOSSLESS_CASTS = {
    ("int", "bigint"),
    ("float", "double"),
    ("array<float>", "array<double>"),
    ("timestamp", "timestamp_ntz"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(
    spark: SparkSession, path: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read Parquet as the table ``name``, or a subset of its ``columns``, after validating the schema.

    Without validation, Spark would fill a missing column with nulls and the job would silently write an empty result.
    ``path`` may also point to a stored table written by another job.
    """
    declared_schema = to_struct_type(SCHEMAS[name])
    read_schema = StructType(
        [declared_schema[column] for column in columns or declared_schema.names]
    )
    table = StoredTable(spark, path)
    is_stored_table = bool(table.versions())
    df = table.read() if is_stored_table else spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in read_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual != expected and (actual, expected) not in _LOSSLESS_CASTS:
            mismatches.append(
                f"{field.name} should be {expected} but is {actual or 'missing'}"
            )
    if mismatches:
        raise SchemaMismatchError(
            f"{path} is not a {name} table: {'; '.join(mismatches)}"
        )
    if is_stored_table:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in read_schema)
        )
    return spark.read.schema(read_schema).parquet(path)


def read_paths(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read well-formed files, directories, glob patterns or remote URIs of any size into one DataFrame.

    Use this for bulk data: large files are split across tasks and filters are pushed down. CSV files are expected to
    have a header. If ``schema`` is omitted, it is inferred at the cost of an extra pass.
    """
    defaults = (
        {"header": True, "escape": '"', "inferSchema": schema is None}
        if file_format == "csv"
        else {}
    )
    return spark.read.load(
        paths if isinstance(paths, str) else list(paths),
        file_format,
        schema,
        **defaults | options,
    )


def count_and_digest(rows: DataFrame) -> tuple[int, int]:
    """Return a scan's row count and a hash of its file paths, sizes and modification times. Reads no data columns."""
    per_file = rows.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).count()
    return tuple(
        per_file.agg(F.sum("count"), bit_xor(xxhash64(*per_file.columns))).first()
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive work uses every core. Large scans are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )
