"""Aggregate the parties' raw gradient updates into one stored gradient per complete round."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, size

from partyframe.federated.averaging import ROUND_KEYS
from partyframe.federated.rosters import (
    audit_rounds,
    aggregate_complete_rounds,
    validate_and_deduplicate,
    explain_rejections,
)
from partyframe.operators.joins import join_history
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable, side_by_side
from partyframe.storage.workspace import materialize

_UPDATE_COLUMNS = [
    "update_id",
    *ROUND_KEYS,
    "party_id",
    "gradient",
    "num_samples",
    "received_at",
]


def run(spark: SparkSession, updates: str, runs: str, output: str) -> DataFrame:
    """Validate the gradient updates and average the rounds in which all parties reported.

    Upserts new and changed rounds into the ``rounds`` table and returns it; reruns are idempotent. Overwrites the
    ``quarantine`` (invalid updates with a reason) and ``waiting`` (incomplete rounds with their missing parties) tables.
    """
    updates_df = read_validated_table(
        spark, updates, "gradient_updates", _UPDATE_COLUMNS
    )
    runs_df = read_validated_table(
        spark, runs, "training_runs", ["run_id", "dim", "num_rounds", "roster"]
    )
    validated_df = materialize(validate_and_deduplicate(updates_df, runs_df), "updates")
    accepted_df = validated_df.filter(isnull("flaw"))
    incomplete_df = audit_rounds(accepted_df, runs_df, unplanned=True).filter(
        size("missing_parties") > 0
    )

    rounds_table = StoredTable(spark, output, "rounds")
    complete_df = aggregate_complete_rounds(accepted_df)
    with side_by_side(spark, 2) as submit:
        submit(
            StoredTable(spark, output, "quarantine").replace,
            explain_rejections(validated_df, runs_df),
        )
        submit(
            StoredTable(spark, output, "waiting").replace,
            incomplete_df.drop("completed_at"),
        )
        stored_df = rounds_table.read(
            or_empty=complete_df.schema, matching=accepted_df.select(*ROUND_KEYS)
        )
        rounds_table.upsert(
            join_history(
                complete_df, stored_df, [*ROUND_KEYS, "fingerprint"], "left_anti"
            ),
            ROUND_KEYS,
        )
    return rounds_table.read()
