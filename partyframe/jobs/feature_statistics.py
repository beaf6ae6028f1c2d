"""Compute feature statistics across all parties from per-party summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from partyframe.federated.samples import (
    MODEL_WIDTH,
    SAMPLE_COLUMNS,
    filter_usable_samples,
)
from partyframe.federated.statistics import (
    PERCENTILES,
    combine_statistics,
    estimate_feature_quantiles,
    compute_local_statistics,
)
from partyframe.session import SKETCH_SETTINGS, default_settings
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable


def run(
    spark: SparkSession, samples: str, output: str, width: int = MODEL_WIDTH
) -> DataFrame:
    """Compute each feature's mean, variance, minimum and maximum, per party and overall.

    Overwrites the ``local`` and ``overall`` tables. Returns ``overall``, which is derived solely from ``local``.
    """
    usable_df = filter_usable_samples(
        read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS), width
    )
    local_stats_df = StoredTable(spark, output, "local").replace(
        compute_local_statistics(usable_df, width)
    )
    return StoredTable(spark, output, "overall").replace(
        combine_statistics(local_stats_df)
    )


def run_quantiles(
    spark: SparkSession,
    samples: str,
    output: str,
    width: int = MODEL_WIDTH,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate feature quantiles per party, to compare distributions without a sort.

    Overwrites and returns the ``quantiles`` table.
    """
    usable_df = filter_usable_samples(
        read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS), width
    )
    with default_settings(spark, SKETCH_SETTINGS):
        return StoredTable(spark, output, "quantiles").replace(
            estimate_feature_quantiles(usable_df, width, percentiles)
        )
