"""Queries that generate tables or write them with a specific storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, inline, lit

from partyframe.federated.samples import with_delivered_counts
from partyframe.functions.records import entries_to_map, leaves
from partyframe.jobs import layouts
from partyframe.operators.sampling import with_uniform
from partyframe.plans.shared import SEED
from partyframe.sources import generated
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.workspace import materialize, create_working_folder


def range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive integers, one per row of ``party_samples``."""
    return generated.range_rows(
        spark, load_table(spark, data_dir, "party_samples").count()
    )


def range_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten-element tensors, one per row of ``party_scores``."""
    return generated.range_tensors(
        spark, load_table(spark, data_dir, "party_scores").count(), shape=[10]
    )


def generate_party_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic samples for each registered party, matching its delivered sample count."""
    registry = load_table(spark, data_dir, "parties")
    parties = with_delivered_counts(
        registry, load_table(spark, data_dir, "party_samples")
    )
    return generated.generate_samples(
        parties.withColumn("num_samples", col("delivered_samples")), SEED
    )


def uniform_random_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a uniform random number to each sample."""
    samples = load_table(spark, data_dir, "party_samples").select(
        "sample_id", "party_id"
    )
    return with_uniform(samples, ["sample_id"], SEED)


def shard_samples_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples partitioned by party, then read them back and summarize each partition."""
    shards = layouts.shard_samples(
        spark,
        table_path(data_dir, "party_samples"),
        create_working_folder(spark, "party-store"),
    )
    return shards.groupBy("party_id").agg(
        count("*").alias("num_rows"),
        F.min("sample_id").alias("min_sample_id"),
        F.max("sample_id").alias("max_sample_id"),
        F.sum(coalesce(array_size("features"), lit(0))).alias("num_values"),
    )


def nested_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shared objects' payloads with ``attrs`` as a map, then flatten them to one row per leaf value."""
    payload = col("payload").withField("attrs", entries_to_map(col("payload.attrs")))
    objects = load_table(spark, data_dir, "shared_objects").select(
        "object_id", payload.alias("payload")
    )
    materialized = materialize(objects, "records")
    return materialized.select(
        "object_id",
        inline(leaves(col("payload"), materialized.schema["payload"].dataType)),
    )
