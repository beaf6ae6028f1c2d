"""Batch-train the models defined in a table and store the results."""

from pyspark.sql import DataFrame, SparkSession

from partyframe.federated.models import (
    get_initial_models,
    train_on_all_parties,
    train_on_rosters,
)
from partyframe.federated.samples import SAMPLE_COLUMNS
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import StoredTable


def run_specs(spark: SparkSession, samples: str, specs: str, output: str) -> DataFrame:
    """Train each model on all parties' samples, using its spec's initial weights, learning rate and round count.

    Overwrites and returns the ``models`` table.
    """
    models_df = get_initial_models(read_validated_table(spark, specs, "model_specs"))
    trained_df = train_on_all_parties(
        models_df, read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS)
    )
    return StoredTable(spark, output, "models").replace(
        trained_df.select("model_id", "weights", "total_samples")
    )


def run_rosters(spark: SparkSession, samples: str, runs: str, output: str) -> DataFrame:
    """Train each run's model on the samples of the parties on its roster.

    Overwrites and returns the ``models`` table.
    """
    models_df = get_initial_models(read_validated_table(spark, runs, "training_runs"))
    trained_df = train_on_rosters(
        models_df, read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS)
    )
    columns = ["run_id", "weights", "num_parties", "total_samples"]
    return StoredTable(spark, output, "models").replace(trained_df.select(*columns))
