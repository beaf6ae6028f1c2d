"""Build summary reports from the raw scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from partyframe.operators.aggregates import group_aggregate
from partyframe.operators.ordering import top_k
from partyframe.operators.sampling import SAMPLE_FRACTION, mark_sampled
from partyframe.operators.scores import SCORE_COLUMNS, ranking_order
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import replace_tables

TOP_ROWS = 5


def run(
    spark: SparkSession,
    scores: str,
    output: str,
    top: int = TOP_ROWS,
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Compute summary statistics for each party's scores.

    Overwrites the ``per_party`` (count, mean, maximum and minimum), ``top_rows``, ``parties`` and ``totals`` (row count
    and random sample size) tables, and returns ``per_party``.
    """
    scores_df = read_validated_table(spark, scores, "party_scores", SCORE_COLUMNS)
    count_exprs = [count("*").alias("num_rows"), count_if("drawn").alias("num_sampled")]
    tables = replace_tables(
        output,
        per_party=group_aggregate(
            scores_df, ["party"], statistics=("rows", "count", "mean", "max", "min")
        ),
        top_rows=top_k(scores_df.dropna(subset="score"), ranking_order(), top),
        totals=mark_sampled(scores_df, fraction, seed).agg(*count_exprs),
    )
    replace_tables(output, parties=tables["per_party"].select("party"))
    return tables["per_party"]
