"""Tests that custom rules match NumPy on each party's full matrix, and that training cannot resume with a changed rule."""

import math
import subprocess
import sys
from fractions import Fraction
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from partyframe.federated import parties
from partyframe.federated.coordinator import Coordinator
from partyframe.federated.descent import TrainingSchedule
from partyframe.federated.fingerprint import fingerprint
from partyframe.federated.reducers import (
    MAJORITY_VOTE,
    MEDIAN,
    TRIMMED_MEAN,
    make_clipped_mean_rule,
    reduce_rounds,
    make_sum_rule,
    make_trimmed_mean_rule,
)
from partyframe.federated.rules import (
    ByParty,
    LocalUpdate,
    MeanOverSamples,
    SumsOverSamples,
    least_squares,
    make_fedavg_rule,
    with_data_transform,
)
from partyframe.jobs import training
from partyframe.operators.ranks import MEDIAN_TRIM, trimmed_means
from partyframe.plans.training import clipped_median_update, clipped_update
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, get_physical_plan, make_samples_df

WARM_START_WEIGHTS = np.arange(1.0, 6.0)
UPDATE_SCHEMA = "run_id long, round_no int, update_id long, party_id string, gradient array<double>, num_samples long"


def reference_clip(gradient):
    return gradient * min(1, 2.5 / np.linalg.norm(gradient))


def terms(matrix):
    return matrix * (matrix @ WARM_START_WEIGHTS)[:, None]


def get_party_gradients(coordinator):
    return coordinator.updates(WARM_START_WEIGHTS).select(
        "party_id", "gradient", "num_samples"
    )


def test_plain_rule_receives_all_party_samples_regardless_of_row_order(spark):
    def rule(data, weights):
        assert not data.features.flags.writeable
        gradients = data.features * (data.features @ weights)[:, None]
        mean = gradients.mean(axis=0)
        by_party = {
            "median": np.median(gradients, axis=0),
            "clip": mean / np.linalg.norm(mean) * 2.5,
            "first": gradients[0],
        }
        return by_party[data.party_id], len(gradients)

    rng = np.random.default_rng(0)
    matrices = {
        party: rng.exponential(size=(20_000, 5))
        for party in ("median", "clip", "first")
    }
    samples = make_samples_df(spark, matrices)
    sorted_result, repartitioned_result = (
        sorted(get_party_gradients(Coordinator.for_rule(df, rule)).collect())
        for df in (samples.orderBy(col("features")[0]), samples.repartition(7))
    )
    expected = {
        "clip": reference_clip(terms(matrices["clip"]).mean(0)),
        "median": np.median(terms(matrices["median"]), 0),
    }
    assert_same_rows(
        [sorted_result[0], sorted_result[2]],
        [(party, gradient.tolist(), 20_000) for party, gradient in expected.items()],
    )
    assert sorted_result == repartitioned_result


def test_block_placement_depends_on_party_rule(spark, monkeypatch):
    monkeypatch.setattr(parties, "MAX_PARTY_VALUES", 1000)
    rng = np.random.default_rng(1)
    sizes = {"mean": 900, "plain": 900, "even": 900, "odd": 901, "small": 4}
    matrices = {
        party: rng.integers(-3, 9, (size, 5)).astype(float)
        for party, size in sizes.items()
    }
    party_rules = {
        "mean": least_squares(),
        "plain": lambda data, weights: LocalUpdate(data.features.max(axis=0), 1),
    }
    matrices["sums"], party_rules["sums"] = matrices["odd"], make_fedavg_rule(
        1, 0.1, lambda gradient: gradient / gradient.max()
    )
    samples = make_samples_df(spark, matrices).repartition(3)
    coordinator = Coordinator.for_rule(
        samples, ByParty(party_rules, clipped_median_update)
    )

    parties_by_placement = [
        {row.party_id for row in blocks.select("party_id").collect()}
        for blocks in coordinator.placement
    ]
    assert parties_by_placement == [
        {"plain", "small"},
        {"mean"},
        {"even", "odd"},
        {"sums"},
    ]
    expected = [
        ("mean", terms(matrices.pop("mean")).mean(0), 900),
        ("plain", matrices.pop("plain").max(0), 1),
    ]
    mean = terms(matrices.pop("sums")).mean(0)
    expected += [("sums", mean / mean.max(), 901)]
    expected += [
        (party, reference_clip(np.median(terms(matrix), axis=0)), len(matrix))
        for party, matrix in matrices.items()
    ]
    assert_same_rows(
        get_party_gradients(coordinator),
        [(party, gradient.tolist(), size) for party, gradient, size in expected],
    )


def test_mean_rule_runs_per_partition_and_plain_rule_avoids_reshuffle(spark):
    def report_block_size(data, weights):
        return LocalUpdate(np.full(5, data.num_samples), data.num_samples)

    samples = spark.range(0, 400, 1, 4).selectExpr(
        "'a' AS party_id", "array_repeat(double(id), 5) AS features"
    )
    assert get_party_gradients(
        Coordinator.for_rule(samples, MeanOverSamples(report_block_size))
    ).first()[1:] == ([100] * 5, 400)
    whole_party_df = get_party_gradients(
        Coordinator.for_rule(samples, report_block_size)
    )
    assert whole_party_df.first()[1:] == (
        [400] * 5,
        400,
    ) and "Exchange" not in get_physical_plan(whole_party_df)


def test_sums_are_computed_per_partition_and_finalized_once_per_candidate(spark):
    def compute_partial_sums(data, weights):
        return [1, data.features.sum() * weights[0]]

    rule = SumsOverSamples(
        compute_partial_sums, lambda totals, size, weights: totals + weights
    )
    rule = with_data_transform(
        rule, lambda data: data._replace(features=-data.features)
    )
    samples = spark.range(0, 400, 1, 4).selectExpr(
        "'a' AS party_id", "array(double(id), 0d) AS features"
    )
    coordinator = Coordinator.for_rule(samples, rule)
    updates = coordinator.updates([[1.0, 0.0], [2.0, 5.0]]).select(
        "candidate", "gradient", "num_samples"
    )
    assert coordinator.placement.whole is None
    assert_same_rows(updates, [(0, [5.0, -79_800.0], 400), (1, [6.0, -159_595.0], 400)])


def test_fedavg_matches_weighted_average_of_local_weights(spark):
    rng = np.random.default_rng(3)
    global_weights = WARM_START_WEIGHTS
    matrices = {
        party: rng.normal(shift, size=(size, 6))
        for party, shift, size in [("a", 0, 3000), ("b", 0.5, 7)]
    }
    for _ in range(2):
        local_weights = []
        for matrix in matrices.values():
            weights = global_weights
            features = matrix[:, :5]
            labels = matrix[:, 5]
            for _ in range(3):
                weights = weights - 0.1 * (
                    features @ weights - labels
                ) @ features / len(matrix)
            local_weights.append(weights)
        global_weights = np.average(local_weights, axis=0, weights=[3000, 7])
    rows = [
        (party, row[:5], row[5])
        for party, matrix in matrices.items()
        for row in matrix.tolist()
    ]
    samples = spark.createDataFrame(
        rows, "party_id string, features array<double>, label double"
    )
    fedavg_rule = make_fedavg_rule(3, 0.1)
    for rule in (fedavg_rule, partial(fedavg_rule)):
        assert Coordinator.for_rule(samples, rule, labelled=True).train(
            WARM_START_WEIGHTS, TrainingSchedule(2, 0.3)
        ) == pytest.approx(global_weights)


@pytest.mark.parametrize("max_values", [1, 1000])
def test_clipping_bounds_outlier_influence_for_any_round_size(spark, max_values):
    inliers = [[1.0, 1.0], [1.0, 1.0], [1.6, 0.7]]
    with_outliers = [*[[1.0, 1.0]] * 3, [31.0, 41.0], [-1e200, 1.0]]
    rounds = {1: inliers, 2: with_outliers, 3: [[7.0, 8.0]], 4: [[1.0], [1.0, 2.0]]}
    rows = [
        (1, round_no, 0, "p", gradient, 1)
        for round_no, gradients in rounds.items()
        for gradient in gradients
    ]
    means = {1: [1.2, 0.9], 2: [1 + 1.2 / 5, 1 + 1.6 / 5], 3: [7.0, 8.0]}
    expected = [
        (1, round_no, *element, len(rounds[round_no]))
        for round_no in means
        for element in enumerate(means[round_no])
    ]
    assert_same_rows(
        reduce_rounds(
            spark.createDataFrame(rows, UPDATE_SCHEMA),
            make_clipped_mean_rule(2.0),
            max_values,
        ),
        expected,
    )


def test_training_with_clipping_handles_gradient_overflow(spark):
    samples = make_samples_df(spark, {"a": [[1.0]], "b": [[2.0]], "wild": [[1e200]]})
    coordinator = Coordinator.for_rule(
        samples, least_squares(), reducer=make_clipped_mean_rule(1.5)
    )
    assert coordinator.train([1.0], TrainingSchedule(1, 0.1)) == pytest.approx(
        1 - 0.1 * (4 - 1.5 / 3)
    )


@pytest.mark.parametrize(
    ("reducer", "kept"), [(TRIMMED_MEAN, slice(1, 9)), (MEDIAN, slice(4, 6))]
)
def test_overflowing_gradient_is_trimmed_not_dropped(spark, reducer, kept):
    matrices = {f"party {n}": [[float(n)]] for n in range(1, 10)} | {"wild": [[1e200]]}
    coordinator = Coordinator.for_rule(
        make_samples_df(spark, matrices), least_squares(), reducer=reducer
    )
    gradients = [*(n * n for n in range(1, 10)), math.inf]
    assert coordinator.train([1.0], TrainingSchedule(1, 0.1)) == pytest.approx(
        1 - 0.1 * np.mean(gradients[kept])
    )


def test_distributed_trimmed_mean_handles_ties_and_non_finite_values(spark):
    groups = {
        "ties": [1.0] * 50 + [2.0] * 49 + [9.0],
        None: [-math.inf, *map(float, range(8)), math.nan],
        "one": [4.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    for trim in (Fraction(1, 10), MEDIAN_TRIM):
        assert_same_rows(
            trimmed_means(df, ["key"], trim),
            [("ties", 1.5, 100), (None, 3.5, 10), ("one", 4.0, 1)],
        )


def test_round_exceeding_task_limit_is_trimmed_by_rank(spark):
    gradients = np.random.default_rng(2).normal(size=(95, 2)).round(1)
    rows = [
        (1, 1, update_id, "p", gradient, 1)
        for update_id, gradient in enumerate(gradients.tolist())
    ]
    reduced = reduce_rounds(
        spark.createDataFrame(rows, UPDATE_SCHEMA),
        make_trimmed_mean_rule(Fraction(1, 4)),
        10,
        task_values=50,
    )
    means = np.sort(gradients, axis=0)[23:72].mean(axis=0)
    assert_same_rows(
        reduced, [(1, 1, pos, mean, 95) for pos, mean in enumerate(means.tolist())]
    )


@pytest.mark.parametrize("max_values", [10, 10**6])
def test_custom_sum_rule_gives_same_result_when_round_exceeds_task_limit(
    spark, max_values
):
    def sum_weighted_unit_gradients(updates):
        sample_weights = updates.num_samples * (updates.party_ids != "barred")
        return np.append(
            sample_weights
            / np.linalg.norm(updates.gradients, axis=1)
            @ updates.gradients,
            sample_weights.sum(),
        )

    gradients = np.random.default_rng(4).normal(size=(400, 3))
    expected = []
    rows = [
        (1, 1 + (n in (1, 3)), n, "p" if n else "barred", gradients[n].tolist(), 1 + n)
        for n in range(400)
    ]
    for round_no, size in ((1, 398), (2, 2)):
        update_ids = np.array([row[2] for row in rows[1:] if row[1] == round_no])
        mean = np.average(
            gradients[update_ids]
            / np.linalg.norm(gradients[update_ids], axis=1)[:, None],
            0,
            1 + update_ids,
        )
        expected += [
            (1, round_no, pos, value, size) for pos, value in enumerate(mean.tolist())
        ]
    updates = spark.createDataFrame(rows, UPDATE_SCHEMA)
    rule = make_sum_rule(
        sum_weighted_unit_gradients, lambda totals: totals[:-1] / totals[-1]
    )
    assert_same_rows(
        reduce_rounds(updates, rule, max_values, task_values=max_values), expected
    )

    partial_counts = reduce_rounds(
        updates.repartition(4), make_sum_rule(lambda updates: 1), max_values
    ).filter("round_no = 1")
    assert partial_counts.first().gradient == (4 if max_values == 10 else 1)


def test_majority_vote_counts_overflowing_gradient_once(spark):
    samples = make_samples_df(
        spark, {"a": [[1.0, 1.0]], "b": [[2.0, 1.0]], "wild": [[1e200, -1e200]]}
    )
    coordinator = Coordinator.for_rule(samples, least_squares(), reducer=MAJORITY_VOTE)
    assert coordinator.train([1.0, 0.0], TrainingSchedule(1, 0.1)) == pytest.approx(
        [0.9, -0.1]
    )


def test_report_calls_rule_once_per_party_per_round(spark):
    def rule(data, weights):
        call_count.add(1)
        return weights, 1

    call_count = spark.sparkContext.accumulator(0)
    report, weights = Coordinator.for_rule(
        make_samples_df(spark, {"a": [[1.0]]}), rule
    ).report([4.0], TrainingSchedule(2, 0.5))
    assert_same_rows(report, [(1, "a", 1, 4.0, 2.0), (2, "a", 1, 2.0, 1.0)])
    assert (weights.tolist(), call_count.value) == ([1.0], 2)


def scaled_by(factor):
    return lambda data, weights: (weights * factor, 1)


def test_fingerprint_depends_on_code_and_captured_values():
    class Scaling:
        def __init__(self, factor):
            self.factor = factor

        def apply(self, data, weights):
            return weights * self.factor, 1

    def make_rule_with_global(limit):
        namespace = {"LIMIT": limit}
        exec(
            "def helper(w): return helper(w[1:]) if w else LIMIT\ndef rule(data, w): return helper(w), 1",
            namespace,
        )
        return namespace["rule"]

    def generate_rules():
        yield from map(
            scaled_by,
            (1, 1.0, 2, np.ones(2), np.ones(3), np.median, np.mean, np.add, {1}, [1]),
        )
        yield from (
            Scaling(1).apply,
            Scaling(2).apply,
            make_rule_with_global(1),
            make_rule_with_global(2),
            partial(scaled_by, 1),
        )
        yield from (
            lambda data, weights: (weights + 1, 1),
            lambda data, weights: (weights - 1, 1),
            None,
        )
        yield from (
            clipped_update,
            clipped_update.rule,
            clipped_median_update,
            MEDIAN,
            TRIMMED_MEAN,
            least_squares(1),
        )
        yield from (
            ByParty(dict.fromkeys(party_ids, clipped_update), least_squares())
            for party_ids in ("ab", "ac")
        )

    digests = list(map(fingerprint, generate_rules()))
    assert len(set(digests)) == len(digests) and digests == list(
        map(fingerprint, generate_rules())
    )
    assert digests[-1] == fingerprint(
        ByParty(dict.fromkeys("ca", clipped_update), least_squares())
    )


def test_fingerprint_is_stable_across_processes(pytestconfig):
    program = (
        "from partyframe.plans.training import *; from partyframe.federated.fingerprint import fingerprint;"
        "print(fingerprint([ByParty(dict.fromkeys(set('abcdef'), clipped_update), clipped_median_update), MEDIAN]))"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", program], cwd=pytestconfig.rootpath, text=True
    )
    rule = ByParty(dict.fromkeys("abcdef", clipped_update), clipped_median_update)
    assert stdout.strip() == fingerprint([rule, MEDIAN])


def test_whole_party_training_resumes_only_with_same_rules(
    spark, tmp_path, output, stop_at_commit
):
    def train(median_parties):
        rule = ByParty(
            dict.fromkeys(median_parties, clipped_median_update), clipped_update
        )
        return training.train(
            spark,
            samples_path,
            output,
            {"one": [1.0]},
            TrainingSchedule(2),
            rule=rule,
            keep_updates=True,
        )

    samples_path = write_table(
        tmp_path, "party_samples", [(1, "a", [1.0]), (2, "a", [1.0]), (3, "a", [9.0])]
    )
    with stop_at_commit("progress", 2):
        train("a")
    with pytest.raises(ValueError, match="other samples or settings"):
        train("b")
    assert train("a").first().weights == pytest.approx([0.81])
    assert_same_rows(
        training.read_updates(spark, output).select("round_no", "gradient"),
        [(1, [1.0]), (2, [0.9])],
    )


def test_early_stopping_applies_per_initialization_and_persists_on_resume(
    spark, tmp_path, output, stop_at_commit
):
    def train(rounds, threshold=0.3):
        initial_weights = {"near": [1.0], "far": [4.0], "remote": [64.0]}
        schedule = TrainingSchedule(rounds, 0.5, threshold)
        model = training.train(
            spark,
            samples_path,
            output,
            initial_weights,
            schedule,
            rule=scaled_by(1),
            keep_updates=True,
        )
        return model.select("start_kind", "weights")

    samples_path = write_table(
        tmp_path, "party_samples", [(1, "a", [1.0]), (2, "b", [1.0])]
    )
    with stop_at_commit("progress", 3):
        train(5)
    assert_same_rows(train(5), [("near", [0.5]), ("far", [0.5]), ("remote", [2.0])])
    convergence = (
        StoredTable(spark, output, "model")
        .read()
        .select("start_kind", "rounds_run", "converged", "last_change")
    )
    assert_same_rows(
        convergence,
        [("near", 2, True, 0.25), ("far", 4, True, 0.25), ("remote", 5, False, 2.0)],
    )
    update_summary = (
        training.read_updates(spark, output)
        .groupBy("start_kind")
        .agg(F.max("round_no"), F.min("gradient"))
    )
    assert_same_rows(
        update_summary, [("near", 2, [0.5]), ("far", 4, [0.5]), ("remote", 5, [4.0])]
    )
    assert_same_rows(train(3), [("near", [0.5]), ("far", [0.5]), ("remote", [8.0])])
    with pytest.raises(ValueError, match="other samples or settings"):
        train(5, threshold=0.1)


def test_resumable_training_uses_labels_and_rejects_unlabelled_samples(
    spark, tmp_path, output
):
    rows = [(1, "a", [1.0], 3.0), (2, "b", [2.0], 6.0), (3, "b", [5.0], None)]
    samples_path = str(tmp_path / "samples")
    schema = "sample_id bigint, party_id string, features array<double>, label double"
    spark.createDataFrame(rows, schema).write.parquet(samples_path)
    model = training.run(
        spark,
        samples_path,
        output,
        9,
        0.4,
        width=1,
        noise=0.0,
        threshold=1e-9,
        labelled=True,
    )
    assert_same_rows(
        model.select("weights", "rounds_run", "converged", "total_samples"),
        [([3.0], 2, True, 2)],
    )
    assert [
        row.sample_id for row in StoredTable(spark, output, "rejected").read().collect()
    ] == [3]
