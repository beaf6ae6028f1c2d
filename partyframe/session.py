"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Sketches are aggregated per party. Above its default of 128 groups, Spark falls back to sort-based aggregation.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"}
# Applied only if not already set in the cluster configuration. Results do not depend on these settings.
DEFAULT_SETTINGS = {**SKETCH_SETTINGS, "spark.sql.session.timeZone": "UTC"}


def get_session(app_name: str, master: str | None = None) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    # Have Spark clean up unused checkpoints, which would otherwise accumulate in streaming jobs.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _get_missing_settings(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a ``with`` block."""
    missing_settings = _get_missing_settings(spark, settings)
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size from its input: one per core, or more if configured."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
