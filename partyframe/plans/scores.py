"""Queries over the parties' scores."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from partyframe.jobs import latest_scores, layouts, score_preparation, score_report
from partyframe.operators.aggregates import (
    build_hll_sketches,
    estimate_distinct,
    group_aggregate,
    unique_values,
)
from partyframe.operators.joins import join_registry
from partyframe.operators.loads import split_into_loads
from partyframe.operators.ordering import top_k, top_k_per_key
from partyframe.operators.overlap import compute_name_overlap
from partyframe.operators.sampling import random_sample, sampled_means
from partyframe.operators.scores import (
    HIGH_SCORE,
    SCORE_COLUMNS,
    add_features,
    ranking_order,
    prepare_scores,
    scale_column,
    sector_statistics,
)
from partyframe.plans.shared import SEED
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.workspace import materialize, create_working_folder


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score table without its timestamp columns."""
    return load_table(spark, data_dir, "party_scores").select(*SCORE_COLUMNS)


def score_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the score table."""
    return group_aggregate(load_scores(spark, data_dir), [], statistics=["rows"])


def doubled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each score."""
    return scale_column(load_scores(spark, data_dir))


def scores_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score with its square and a 0/1 pass flag."""
    return add_features(load_scores(spark, data_dir))


def scores_with_boolean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score with its square and a boolean pass flag."""
    return add_features(load_scores(spark, data_dir), flag_type="boolean")


def high_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a raw score of at least 80."""
    return load_scores(spark, data_dir).filter(col("score") >= HIGH_SCORE)


def score_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the doubled scores of at least 80, with their features."""
    return score_preparation.run(
        spark,
        table_path(data_dir, "party_scores"),
        create_working_folder(spark, "prepared"),
    )


def score_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the score count, mean, maximum and minimum per party."""
    return score_report.run(
        spark,
        table_path(data_dir, "party_scores"),
        create_working_folder(spark, "report"),
        seed=SEED,
    )


def prepared_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, max and min of prepared scores per party in one scan, without materializing them."""
    return group_aggregate(prepare_scores(load_scores(spark, data_dir)), ["party"])


def materialize_prepared_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the prepared scores once and return per-party row counts and means alongside the overall ones."""
    materialized = materialize(prepare_scores(load_scores(spark, data_dir)), "prepared")
    overall = group_aggregate(materialized, [], statistics=("rows", "mean")).toDF(
        "overall_rows", "overall_mean"
    )
    per_party = group_aggregate(materialized, ["party"], statistics=("rows", "mean"))
    return per_party.withColumn("all", overall.select(struct("*")).scalar()).select(
        *per_party.columns, "all.*"
    )


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores as a catalog table and read it back by name. Each data directory gets its own table."""
    table_name = f"partyframe.scores_{zlib.crc32(str(data_dir).encode()):08x}"
    warehouse = create_working_folder(spark, "warehouse")
    published = layouts.publish_scores(
        spark, table_path(data_dir, "party_scores"), warehouse, table_name
    )
    return published.select(*SCORE_COLUMNS, "scored_at")


def join_scores_to_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of registered parties, enriched with each party's sector and declared sample count."""
    joined = join_registry(
        load_scores(spark, data_dir), load_table(spark, data_dir, "parties")
    )
    return joined.select(*SCORE_COLUMNS, "sector", "num_samples")


def name_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and exact total score per name, across all parties."""
    return group_aggregate(
        load_scores(spark, data_dir), ["name"], statistics=("rows", "sum")
    )


def distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parties in the score table, including unregistered ones."""
    return unique_values(load_scores(spark, data_dir), "party")


def sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scores in descending order and return them with their rank."""
    return layouts.sort_scores(
        spark,
        table_path(data_dir, "party_scores"),
        create_working_folder(spark, "sorted"),
    )


def top_five_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring rows."""
    return top_k(
        load_scores(spark, data_dir).dropna(subset="score"), ranking_order(), 5
    )


def top_scores_per_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring rows for each party."""
    top_scores = top_k_per_key(
        load_scores(spark, data_dir).dropna(subset="score"),
        ["party"],
        ranking_order(),
        5,
    )
    return top_scores.select("party", "place", "row_id", "name", "score")


def first_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five prepared rows in arrival order."""
    return top_k(prepare_scores(load_scores(spark, data_dir)), ["row_id"], 5)


def sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the scores."""
    return random_sample(load_scores(spark, data_dir), seed=SEED)


def sampled_party_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's mean score from a 10% random sample of its rows."""
    return sampled_means(load_scores(spark, data_dir), ["party"], seed=SEED)


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct name count per party and overall, using one HyperLogLog sketch per party."""
    sketches = build_hll_sketches(load_scores(spark, data_dir), "party", "name")
    return estimate_distinct(sketches, "party").withColumnRenamed(
        "estimate", "approx_names"
    )


def sector_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates and mean scores by sector."""
    return sector_statistics(
        load_scores(spark, data_dir), load_table(spark, data_dir, "parties")
    )


def cross_party_name_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names shared by each pair of parties and compute each party's mean score for those names."""
    return compute_name_overlap(load_scores(spark, data_dir))


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental load of scores and return the latest score per party and name."""
    output_dir = create_working_folder(spark, "latest-scores")
    for load_no, load_df in enumerate(
        split_into_loads(load_table(spark, data_dir, "party_scores"), "received_at")
    ):
        latest_scores.apply_load(load_df, output_dir, load_no)
    return latest_scores.read_latest(spark, output_dir)
