"""Streaming jobs for score preparation, per-party statistics and daily pass rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from partyframe.functions.integers import exact_sum
from partyframe.operators.joins import join_history
from partyframe.operators.scores import SCORE_COLUMNS, daily_pass_rates, prepare_scores
from partyframe.storage.tables import StoredTable
from partyframe.streaming import sinks

_STATISTICS_SCHEMA = "party string, num_scores bigint, total decimal(38,0), mean_score double, max_score bigint, min_score bigint"


def start_preparation(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the prepared scores to a table."""
    return sinks.append_rows(
        prepare_scores(scores.select(*SCORE_COLUMNS)), output, interval
    )


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Read all prepared scores written by :func:`start_preparation`."""
    schema = "row_id bigint, party string, name string, score bigint, score_squared bigint, passed tinyint"
    return sinks.read_appended_rows(spark, output, schema)


def start_party_statistics(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each party's count, mean, maximum and minimum, deduplicating by ``row_id``.

    Duplicates can arrive arbitrarily late, so every processed row must be retained. The rows are stored in the Parquet
    table ``counted``, at a few bytes each, rather than in the state store on the executors' disks. Each batch reads
    only the part of that table that overlaps its ID range.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_statistics(
            _deduplicate_batch(batch_df, output, batch_id), output, batch_id
        )

    return sinks.for_each_batch(
        scores.select("row_id", "party", "score"), process_batch, output, interval
    )


def read_party_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest statistics written by :func:`start_party_statistics`."""
    return (
        StoredTable(spark, output, "statistics")
        .read(or_empty=_STATISTICS_SCHEMA)
        .drop("total")
    )


def start_pass_rates(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each party's daily pass rate. Late rows update the date on which they were scored."""
    return sinks.upsert_changes(
        daily_pass_rates(scores), ["party", "score_date"], output, interval
    )


def read_pass_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest pass rates written by :func:`start_pass_rates`."""
    schema = "party string, score_date date, num_scores bigint, num_passed bigint, pass_rate double"
    return sinks.read_upserted_rows(spark, output, schema)


def _deduplicate_batch(batch_df: DataFrame, output: str, batch_id: int) -> DataFrame:
    processed_table = StoredTable(batch_df.sparkSession, output, "counted")
    existing_scores = processed_table.read(
        batch_id, batch_df.schema, matching=batch_df.select("row_id")
    )
    new_scores = join_history(
        batch_df.dropDuplicates(["row_id"]), existing_scores, ["row_id"], "left_anti"
    )
    return processed_table.append(new_scores, batch_id, order=["row_id"])


def _update_statistics(scores: DataFrame, output: str, batch_id: int) -> None:
    table = StoredTable(scores.sparkSession, output, "statistics")
    batch_stats = scores.groupBy("party").agg(
        count("score").alias("num_scores"),
        exact_sum(col("score")).alias("total"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
        lit(True).alias("is_changed"),
    )
    merged_stats = (
        batch_stats.unionByName(
            table.read(before=batch_id, or_empty=_STATISTICS_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("party")
        .agg(
            F.sum("num_scores").alias("num_scores"),
            F.sum("total").alias("total"),
            try_divide(F.sum("total").cast("double"), F.sum("num_scores")).alias(
                "mean_score"
            ),
            F.max("max_score").alias("max_score"),
            F.min("min_score").alias("min_score"),
            bool_or("is_changed").alias("is_changed"),
        )
    )
    table.upsert(
        merged_stats.filter("is_changed").drop("is_changed"), ["party"], batch_id
    )
