"""Run an end-to-end federated training session from one command, to explore a new federation."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from partyframe.federated.coordinator import Coordinator
from partyframe.federated.descent import (
    FIXED_ROUNDS,
    UNTIL_CONVERGED,
    Round,
    TrainingSchedule,
)
from partyframe.federated.rules import NOISE_STD
from partyframe.federated.samples import (
    MODEL_WIDTH,
    SAMPLE_COLUMNS,
    filter_usable_samples,
)
from partyframe.operators.joins import concat_tagged
from partyframe.sources.local import from_items
from partyframe.sources.tables import read_validated_table
from partyframe.storage.tables import replace_tables

ANALYSIS_SCHEDULE = TrainingSchedule(rounds=2)
_REPORT_COLUMNS = ["stage", "round_no", "party_id", "metric", "value"]


def run(
    spark: SparkSession,
    samples: str,
    output: str,
    width: int = MODEL_WIDTH,
    noise: float = NOISE_STD,
    seed: int = 0,
) -> DataFrame:
    """Run every federated training stage with a single pass over the samples.

    The stages are ``party_shapes``, ``fixed_rounds`` (zero-initialized), ``round_analysis`` (each party's contribution
    over two rounds), ``plain_average`` (one unweighted average at the resulting weights) and ``convergence`` (randomly
    initialized). Overwrites the ``models`` and ``report`` tables. Returns ``report``, which has one ``value`` per
    stage, round, party and ``metric``.
    """
    usable_df = filter_usable_samples(
        read_validated_table(spark, samples, "party_samples", SAMPLE_COLUMNS), width
    )
    coordinator = Coordinator.for_least_squares(usable_df, width, noise=noise)
    rng = np.random.default_rng(seed)
    zero_weights = np.zeros(width)

    def with_new_seed(weighted: bool = True) -> Coordinator:
        return replace(coordinator, seed=int(rng.integers(2**63)), weighted=weighted)

    fixed_rounds = list(with_new_seed().rounds(zero_weights, FIXED_ROUNDS))
    contributions_df, analysis_weights = with_new_seed().report(
        zero_weights, ANALYSIS_SCHEDULE
    )
    unweighted_result = with_new_seed(weighted=False).ask(analysis_weights)
    convergence_rounds = list(
        with_new_seed().rounds(rng.standard_normal(width), UNTIL_CONVERGED)
    )

    final_models = [
        {"stage": "fixed_rounds", **vars(fixed_rounds[-1])},
        {"stage": "convergence", **vars(convergence_rounds[-1])},
    ]
    stage_dfs = {
        "party_shapes": coordinator.party_sizes().withColumn("dim", lit(width)),
        "fixed_rounds": _build_round_table(spark, fixed_rounds).drop("converged"),
        "round_analysis": contributions_df,
        "plain_average": from_items(
            spark,
            [{"gradient_norm": float(np.linalg.norm(unweighted_result.gradients))}],
        ),
        "convergence": _build_round_table(spark, convergence_rounds),
    }
    report_df = concat_tagged(
        {stage: _unpivot_metrics(df) for stage, df in stage_dfs.items()}, "stage"
    )
    return replace_tables(
        output,
        models=from_items(spark, final_models),
        report=report_df.select(*_REPORT_COLUMNS),
    )["report"]


def _build_round_table(spark: SparkSession, rounds: Sequence[Round]) -> DataFrame:
    fields = ("round_no", "weight_norm", "change", "converged")
    records = [{field: getattr(result, field) for field in fields} for result in rounds]
    return from_items(spark, records).withColumn(
        "round_no", col("round_no").cast("int")
    )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    id_columns = [name for name in ("round_no", "party_id") if name in df.columns]
    metric_columns = [name for name in df.columns if name not in id_columns]
    numeric_df = df.withColumns(
        {name: col(name).cast("double") for name in metric_columns}
    )
    return numeric_df.unpivot(id_columns, metric_columns, "metric", "value")
