"""Write tables in the layout their consumers need: sorted, partitioned by party, or registered in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from partyframe.operators.scores import SCORE_COLUMNS, ranking_order
from partyframe.sources.catalog import publish_table, read_catalog_table
from partyframe.sources.tables import read_validated_table
from partyframe.storage.party_store import write_by_party
from partyframe.storage.sorted_store import read_sorted, write_sorted
from partyframe.storage.tables import StoredTable


def sort_scores(spark: SparkSession, scores: str, output: str) -> DataFrame:
    """Write the scores in descending order.

    Overwrites the table at ``output`` and returns its rows with their sort positions.
    """
    table = StoredTable(spark, output)
    write_sorted(
        read_validated_table(spark, scores, "party_scores", SCORE_COLUMNS),
        ranking_order(),
        table,
    )
    return read_sorted(table)


def shard_samples(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Write the samples partitioned by party.

    Overwrites and returns the table at ``output``. Use ``storage.party_store.read_party`` to read a single party.
    """
    return write_by_party(
        read_validated_table(spark, samples, "party_samples"),
        StoredTable(spark, output),
    )


def publish_scores(
    spark: SparkSession, scores: str, output: str, name: str = "partyframe.party_scores"
) -> DataFrame:
    """Publish the scores as a catalog table stored under ``output``, and read them back by name."""
    publish_table(read_validated_table(spark, scores, "party_scores"), name, output)
    return read_catalog_table(spark, name)
