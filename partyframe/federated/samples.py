"""Sample validation. A sample is usable if it has a party id and the expected number of features, all finite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, max_by, struct, when

from partyframe.functions import vectors

MODEL_WIDTH = 5
SAMPLE_COLUMNS = ["sample_id", "party_id", "features"]


def filter_usable_samples(
    samples: DataFrame, width: int | None = MODEL_WIDTH, labelled: bool = False
) -> DataFrame:
    """Return usable samples of the given ``width`` (any if ``None``). ``labelled`` also requires a finite label."""
    usable = samples.filter(
        col("party_id").isNotNull() & vectors.is_usable(col("features"), width)
    )
    return usable.filter(vectors.is_finite(col("label"))) if labelled else usable


def get_rejected_samples(
    samples: DataFrame, width: int = MODEL_WIDTH, labelled: bool = False
) -> DataFrame:
    """Return the unusable samples, with the first failed check as ``reason``."""
    features = col("features")
    reason = (
        when(col("party_id").isNull(), "no_party")
        .when(features.isNull(), "no_features")
        .when(array_size(features) != width, "wrong_width")
        .when(~vectors.all_finite(features), "not_finite")
    )
    if labelled:
        reason = reason.when(~vectors.is_finite(col("label")), "no_label")
    return samples.withColumn("reason", reason).filter(col("reason").isNotNull())


def party_shapes(samples: DataFrame) -> DataFrame:
    """Return each party's matrix shape (``num_samples``, ``dim``) and count of mismatched rows (``num_misfits``).

    ``dim`` is the most common feature vector length (the smallest on a tie), or null if the party has no vectors.
    """
    length_counts = (
        samples.filter(col("party_id").isNotNull())
        .groupBy("party_id", array_size("features").alias("length"))
        .agg(count("*").alias("size"))
    )
    non_null_count = when(col("length").isNotNull(), col("size")).otherwise(0)
    return length_counts.groupBy("party_id").agg(
        F.sum("size").alias("num_samples"),
        max_by("length", struct(non_null_count, -col("length"))).alias("dim"),
        (F.sum("size") - F.max(non_null_count)).alias("num_misfits"),
    )


def with_delivered_counts(parties: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``delivered_samples``, each registered party's sample count including unusable samples."""
    counts = samples.groupBy("party_id").agg(count("*").alias("delivered_samples"))
    return parties.join(counts, "party_id", "left").fillna(0, ["delivered_samples"])
