"""Prepare all parties' scores and store the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from partyframe.operators.scores import (
    HIGH_SCORE,
    PASS_MARK,
    SCALE_FACTOR,
    SCORE_COLUMNS,
    find_overflowing_scores,
    prepare_scores,
)
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import replace_tables

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    scores: str,
    output: str,
    factor: int = SCALE_FACTOR,
    pass_mark: int = PASS_MARK,
    minimum: int = HIGH_SCORE,
) -> DataFrame:
    """Scale the scores, add derived features and filter by the ``minimum`` score.

    Overwrites the ``prepared`` and ``overflowing`` (scores that would overflow) tables, and returns ``prepared``.
    """
    scores_df = read_validated_table(spark, scores, "party_scores", SCORE_COLUMNS)
    log.info(
        "%s has %d rows of %s",
        scores,
        scores_df.count(),
        scores_df.schema.simpleString(),
    )
    prepared_df = prepare_scores(scores_df, factor, pass_mark, minimum)
    return replace_tables(
        output,
        prepared=prepared_df,
        overflowing=find_overflowing_scores(scores_df, factor),
    )["prepared"]
