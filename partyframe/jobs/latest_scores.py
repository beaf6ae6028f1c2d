"""Incrementally maintain the latest score per party and person from successive deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, isnull, struct

from partyframe.operators.joins import join_history
from partyframe.operators.ordering import first_per_key
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable

_KEY = ["party", "name"]
_COLUMNS = [*_KEY, "score", "scored_at", "row_id"]


def run(
    spark: SparkSession, scores: str, output: str, load_no: int | None = None
) -> DataFrame:
    """Merge one delivery of scores into the table of latest scores, and return that table."""
    apply_load(
        read_validated_table(spark, scores, "party_scores", _COLUMNS), output, load_no
    )
    return read_latest(spark, output)


def apply_load(scores: DataFrame, output: str, load_no: int | None = None) -> None:
    """Upsert new or more recent rows into ``latest``, and quarantine rows with a null party or name in ``set_aside``.

    Rows are ranked by ``scored_at`` descending (nulls last), with ties broken by the highest ``row_id``. Loads are
    therefore idempotent and order-independent. Passing an already applied ``load_no`` only avoids redundant work.
    """
    spark = scores.sparkSession
    scores = scores.select(*_COLUMNS)
    has_key = col("party").isNotNull() & col("name").isNotNull()
    StoredTable(spark, output, "set_aside").upsert(
        scores.filter(~has_key).distinct(), ["row_id"], load_no
    )

    latest_table = StoredTable(spark, output, "latest")
    recency = struct("scored_at", "row_id")
    incoming_df = first_per_key(
        scores.filter(has_key), _KEY, [desc_nulls_last("scored_at"), desc("row_id")]
    )
    stored_df = latest_table.read(
        or_empty=scores.schema, matching=scores.filter(has_key).select(*_KEY)
    )
    stored_recency_df = stored_df.select(*_KEY, recency.alias("stored"))
    updates_df = join_history(incoming_df, stored_recency_df, _KEY, "left").filter(
        isnull("stored") | (recency > col("stored"))
    )
    latest_table.upsert(updates_df.drop("stored"), _KEY, load_no)


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest score for each party and name."""
    return StoredTable(spark, output, "latest").read()
