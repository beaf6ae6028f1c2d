import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import rand

from partyframe.errors import EmptyInputError
from partyframe.federated import blocks, exchange
from partyframe.federated.coordinator import MAX_CONDENSED_WIDTH, Coordinator
from partyframe.federated.descent import (
    UNTIL_CONVERGED,
    TrainingSchedule,
    run_gradient_descent,
)
from partyframe.federated.local import compute_local_gradients
from partyframe.federated.models import (
    compute_initial_gradients,
    get_initial_models,
    train_on_rosters,
)
from partyframe.federated.reducers import MEDIAN, TRIMMED_MEAN
from partyframe.federated.rules import LocalUpdate, least_squares
from partyframe.jobs import convergence, training
from partyframe.plans import training as queries
from partyframe.sources.tables import SCHEMAS, table_path
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.support import (
    assert_same_rows,
    read_rows,
    make_samples_df,
    settings,
    read_valid_sample_rows,
)

WARM_START_WEIGHTS = np.arange(1.0, 6.0)
SMALL_PARTIES = {"P": [[1, 0], [0, 2]], "Q": [[1, 1], [2, 0], [0, 1]]}


def matrices(data_dir):
    features_by_party = defaultdict(list)
    for row in read_valid_sample_rows(data_dir):
        features_by_party[row["party_id"]].append(row["features"])
    return {party: np.array(rows) for party, rows in features_by_party.items()}


def expected_noise_free_weights(matrix, weights, rounds=3, rate=0.1):
    return (
        np.linalg.matrix_power(
            np.eye(len(weights)) - rate * matrix.T @ matrix / len(matrix), rounds
        )
        @ weights
    )


def test_local_gradients_match_hand_computed_values(spark):
    gradients_df = compute_local_gradients(
        make_samples_df(spark, SMALL_PARTIES), [1, 2]
    )
    assert_same_rows(gradients_df, [("P", [0.5, 4.0], 2), ("Q", [7 / 3, 5 / 3], 3)])


def test_training_rounds_match_hand_computed_values(spark):
    samples_df = make_samples_df(spark, SMALL_PARTIES)
    weights = np.array([1.0, 2.0])
    coordinator = Coordinator.for_least_squares(samples_df, 2)
    weight_history = np.array(
        [result.weights for result in coordinator.rounds(weights)]
    )
    assert weight_history == pytest.approx(
        np.array([[0.84, 1.74], [0.7044, 1.5144], [0.589584, 1.318584]])
    )
    assert replace(coordinator, weighted=False).ask(weights).gradients[
        0
    ] == pytest.approx([17 / 12, 17 / 6])
    assert (
        coordinator.train(weights, TrainingSchedule(rounds=0)).tolist()
        == weights.tolist()
        == [1.0, 2.0]
    )


def test_fixed_round_training_supports_rule_without_loss(spark):
    def step_toward_mean(data, weights):
        return LocalUpdate(weights - data.features.mean(axis=0), data.num_samples)

    coordinator = Coordinator.for_rule(
        make_samples_df(spark, SMALL_PARTIES), step_toward_mean
    )
    assert coordinator.train(
        [9, 9], TrainingSchedule(rounds=1, learning_rate=1.0)
    ) == pytest.approx([0.8, 0.8])


def test_parties_can_use_different_rules_or_skip_a_round(spark):
    def update_only_q(data, weights):
        return (
            least_squares()(data, weights)
            if data.party_id == "Q"
            else LocalUpdate(weights, 0)
        )

    result = Coordinator.for_rule(
        make_samples_df(spark, SMALL_PARTIES), update_only_q
    ).ask([1, 2])
    assert (result.gradients[0].tolist(), result.total_samples) == (
        pytest.approx([7 / 3, 5 / 3]),
        3,
    )


@pytest.mark.parametrize(
    ("start", "rounds", "kept", "converged"),
    [(1, 8, 0.0016384, True), (0, 2, 0, True), (100, 10, 0.01048576, False)],
)
def test_convergence_check_skips_first_round_and_discards_last_step(
    start, rounds, kept, converged
):
    *_, last = run_gradient_descent(
        lambda weights, round_no: weights, np.array([start]), UNTIL_CONVERGED
    )
    assert (last.round_no, last.weights[0], last.converged) == (
        rounds,
        pytest.approx(kept),
        converged,
    )


@pytest.mark.parametrize("width", [3, 11, 12, MAX_CONDENSED_WIDTH + 1])
def test_block_updates_match_row_level_updates(spark, width):
    rng = np.random.default_rng(width)
    parties = {
        "hot": rng.normal(2, 3, (900, width + 1)),
        "tiny": rng.normal(size=(2, width + 1)),
    }
    parties["flat"] = np.ones((100, width + 1))
    samples_df = make_samples_df(spark, parties, labelled=True).repartition(5)
    candidates = rng.normal(size=(2, width))
    expected = []
    for candidate, weights in enumerate(candidates):
        for party, rows in parties.items():
            residuals = rows @ [*weights, -1]
            gradient = (rows[:, :-1] * residuals[:, None]).mean(axis=0)
            expected.append(
                (
                    candidate,
                    party,
                    gradient.tolist(),
                    float(np.mean(residuals**2) / 2),
                    len(rows),
                )
            )
    assert_same_rows(
        Coordinator.for_least_squares(samples_df, width, labelled=True).updates(
            candidates
        ),
        expected,
    )


@pytest.mark.parametrize("width", [5, 12, 13])
def test_gradients_are_numerically_stable_for_offset_and_huge_features(spark, width):
    offset, huge = np.random.default_rng(width).normal(size=(2, 40, width))
    offset[:, :2] += 1.7e9
    huge[0, 0] = 1e160
    weights = np.array([1.0, -1.0, *[0.5] * (width - 2)])
    specs_df = spark.createDataFrame(
        [(1, None, 1, 0.1, weights.tolist()), (2, width, 1, 0.1, None)],
        SCHEMAS["model_specs"],
    )
    rows = compute_initial_gradients(
        get_initial_models(specs_df),
        make_samples_df(spark, {"offset": offset, "huge": huge}),
    ).collect()
    actual = {(row.model_id, row.party_id): row.gradient for row in rows}
    high_precision = offset.astype(np.longdouble)
    terms = (high_precision * (high_precision @ weights)[:, None]).astype(float)
    assert (
        np.abs(actual[1, "offset"] - terms.mean(axis=0))
        <= 1e-6 * np.abs(terms).mean(axis=0)
    ).all()
    assert actual[2, "huge"] == actual[2, "offset"] == [0.0] * width


def test_deep_tree_merge_with_small_buffer_returns_one_block_per_group(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    rng = np.random.default_rng(0)
    parties = {f"party-{i}": rng.normal(size=(5 + 20 * i, 2)) for i in range(12)}
    packed_df = (
        blocks.pack_samples(make_samples_df(spark, parties).repartition(9))
        .orderBy(rand(0))
        .repartition(4)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        merged = blocks.merge_blocks(
            packed_df, ["party_id"], buffer_bytes=200
        ).collect()
    assert sorted(block.party_id for block in merged) == sorted(parties)
    for block in merged:
        factor = np.frombuffer(block.cells).reshape(2, 2)
        matrix = parties[block.party_id]
        assert block.num_samples == len(matrix)
        assert factor.T @ factor == pytest.approx(matrix.T @ matrix)


def test_condensed_and_per_row_noise_give_same_gradient_covariance(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 2)) @ [[1, 1], [0, 2]]
    samples_df = make_samples_df(spark, {"P": matrix})
    expected = 0.1**2 * matrix.T @ matrix / len(matrix) ** 2
    per_row_coordinator = Coordinator.for_rule(samples_df, least_squares(noise=0.1))
    for coordinator in (
        per_row_coordinator,
        Coordinator.for_least_squares(samples_df, 2, noise=0.1),
    ):
        draws = coordinator.ask(np.zeros((2000, 2))).gradients
        assert draws.T @ draws / len(draws) == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("width", [3, 13])
def test_seeded_noise_varies_by_round_and_is_independent_of_partitioning(spark, width):
    df = make_samples_df(
        spark, {"P": np.random.default_rng(0).normal(size=(500, width))}
    )
    single, partitioned = (
        Coordinator.for_least_squares(df.repartition(n), width, noise=0.1, seed=1)
        for n in (1, 6)
    )
    first_round_gradients = single.ask(np.zeros(width), round_no=1).gradients
    assert partitioned.ask(np.zeros(width), round_no=1).gradients == pytest.approx(
        first_round_gradients
    )
    assert partitioned.ask(np.zeros(width), round_no=2).gradients != pytest.approx(
        first_round_gradients
    )


def test_training_with_far_more_features_than_samples(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3, 2048))
    weights = rng.normal(size=2048)
    samples = [(i, "ab"[i % 2], row) for i, row in enumerate([*matrix.tolist(), [2.0]])]
    write_table(tmp_path, "party_samples", samples)
    runs = [
        (1, None, 2048, 3, 1e-3, weights.tolist(), ["a", "b"]),
        (2, None, 1, 1, 0.1, [1.0], ["a", "b"]),
    ]
    write_table(tmp_path, "training_runs", runs)
    expected_wide = [
        (1, pos, weight, 2, 3)
        for pos, weight in enumerate(
            expected_noise_free_weights(matrix, weights, rate=1e-3).tolist()
        )
    ]
    assert_same_rows(
        queries.federated_train_rosters(spark, str(tmp_path)),
        [*expected_wide, (2, 0, 0.6, 1, 1)],
    )


def test_wide_runs_sharing_large_parties_do_not_shuffle_blocks_per_roster_entry(
    spark, monkeypatch
):
    width, rng = 300, np.random.default_rng(0)
    monkeypatch.setattr(exchange, "WEIGHTS_PER_TILE", 8 * width)
    parties = {
        name: rng.normal(size=(size, width))
        for name, size in (("a", 1200), ("b", 400), ("c", 2))
    }
    initial_weights = rng.normal(size=(20, width))
    rosters = [["a", "b", "a"], ["a", "c", "absent"], ["b"], ["absent"]]
    rows = [
        (i, None, width, i % 3, 0.1, weights.tolist(), rosters[i % 4])
        for i, weights in enumerate(initial_weights)
    ]
    runs_df = get_initial_models(spark.createDataFrame(rows, SCHEMAS["training_runs"]))

    def assert_empty_then_merge(roster_blocks_df, *args, **kwargs):
        assert roster_blocks_df.isEmpty()
        return blocks.merge_blocks(roster_blocks_df, *args, **kwargs)

    monkeypatch.setattr(
        "partyframe.federated.models.merge_blocks", assert_empty_then_merge
    )
    expected = []
    for run_id, weights in enumerate(initial_weights):
        if roster_matrices := [
            parties[name] for name in sorted(parties.keys() & rosters[run_id % 4])
        ]:
            pooled = np.vstack(roster_matrices)
            expected.append(
                (
                    run_id,
                    expected_noise_free_weights(pooled, weights, run_id % 3).tolist(),
                    len(roster_matrices),
                    len(pooled),
                )
            )
    trained_df = train_on_rosters(runs_df, make_samples_df(spark, parties))
    assert_same_rows(
        trained_df.select("run_id", "weights", "num_parties", "total_samples"), expected
    )


def test_noisy_training_stays_near_the_noise_free_result(spark, any_dir):
    parties = matrices(any_dir)
    pooled = np.vstack(list(parties.values()))
    rows = sorted(queries.federated_training_job(spark, any_dir).collect())
    for start_kind, initial_weights in (
        ("zero", np.zeros(5)),
        ("warm", WARM_START_WEIGHTS),
    ):
        model = [row for row in rows if row.start_kind == start_kind]
        weights = np.array([row.weight for row in model])
        assert (
            0
            < np.abs(
                weights - expected_noise_free_weights(pooled, initial_weights)
            ).max()
            <= 0.1 * np.linalg.norm(pooled) / len(pooled)
        )
        assert_same_rows(
            [row[3:] for row in model],
            [(float(np.linalg.norm(weights)), len(parties), len(pooled))] * 5,
        )


def test_training_resumes_after_last_completed_round(
    spark, awkward_dir, tmp_path, output, stop_at_commit
):
    samples_path = table_path(awkward_dir, "party_samples")
    with stop_at_commit("progress", 2):
        training.run(spark, samples_path, output, start=WARM_START_WEIGHTS)
    assert StoredTable(spark, output, "progress").versions() == [1]
    resumed_df = training.run(spark, samples_path, output, start=WARM_START_WEIGHTS)
    assert_same_rows(
        resumed_df,
        training.run(
            spark,
            samples_path,
            str(tmp_path / "uninterrupted"),
            start=WARM_START_WEIGHTS,
        ).collect(),
    )
    with pytest.raises(ValueError, match="other samples or settings"):
        training.run(spark, samples_path, output, start=WARM_START_WEIGHTS, rate=0.5)

    shapes_df = StoredTable(spark, output, "shapes").read()
    assert_same_rows(
        shapes_df,
        [(party, *matrix.shape) for party, matrix in matrices(awkward_dir).items()],
    )
    reasons = [
        row.reason for row in StoredTable(spark, output, "rejected").read().collect()
    ]
    assert set(reasons) == {"no_party", "no_features", "wrong_width", "not_finite"}
    assert len(reasons) + len(read_valid_sample_rows(awkward_dir)) == len(
        read_rows(awkward_dir, "party_samples")
    )


def test_resume_rejects_changed_samples_with_same_row_count(spark, tmp_path, output):
    training.run(
        spark,
        write_table(tmp_path, "party_samples", [(1, "a", [1.0])]),
        output,
        rounds=1,
        width=1,
    )
    assert StoredTable(spark, output, "rejected").read().isEmpty()
    with pytest.raises(ValueError, match="other samples or settings"):
        training.run(
            spark,
            write_table(tmp_path, "party_samples", [(1, "a", [2.0])]),
            output,
            rounds=1,
            width=1,
        )


def test_training_with_custom_rules(spark, any_dir):
    clinics = {
        row["party_id"]
        for row in read_rows(any_dir, "parties")
        if row["sector"] == "clinic"
    }
    parties, weights, expected = matrices(any_dir), WARM_START_WEIGHTS, []
    for round_no in (1, 2, 3):
        limits = {party: 1 if party in clinics else np.inf for party in parties}
        gradients = [
            (x @ weights).clip(-limits[party], limits[party]) @ x / len(x)
            for party, x in parties.items()
        ]
        trim_count = len(parties) // 10
        weights = weights - 0.1 * np.sort(gradients, axis=0)[
            trim_count : len(parties) - trim_count
        ].mean(axis=0)
        counts = len(parties), sum(map(len, parties.values()))
        expected += [
            (round_no, pos, weight, *counts)
            for pos, weight in enumerate(weights.tolist())
        ]
    assert_same_rows(queries.federated_custom_training_job(spark, any_dir), expected)


def test_training_with_custom_rules_resumes(
    spark, awkward_dir, tmp_path, output, stop_at_commit
):
    def train(output_dir, reducer=MEDIAN):
        samples_path = table_path(awkward_dir, "party_samples")
        initial_weights = {"warm": WARM_START_WEIGHTS, "cold": -WARM_START_WEIGHTS}
        return training.train(
            spark,
            samples_path,
            output_dir,
            initial_weights,
            TrainingSchedule(2),
            rule=queries.clipped_update,
            reducer=reducer,
        )

    with stop_at_commit("progress", 2):
        train(output)
    with pytest.raises(ValueError, match="other samples or settings"):
        train(output, TRIMMED_MEAN)
    assert_same_rows(train(output), train(str(tmp_path / "uninterrupted")).collect())


@pytest.mark.parametrize("job", [training.run, convergence.run])
def test_training_rejects_input_without_valid_samples(spark, tmp_path, output, job):
    with pytest.raises(EmptyInputError):
        job(
            spark,
            write_table(
                tmp_path, "party_samples", [(1, None, [0.0] * 5), (2, "a", [0.0])]
            ),
            output,
        )


def test_convergence_from_random_initialization_logs_every_round(
    spark, data_dir, output
):
    model = convergence.run(
        spark, table_path(data_dir, "party_samples"), output, threshold=0.01, seed=3
    ).first()
    rounds = (
        StoredTable(spark, output, "round_log").read().orderBy("round_no").collect()
    )
    assert model.converged and [row.round_no for row in rounds] == list(
        range(1, model.rounds_run + 1)
    )
    assert (
        rounds[0].weight_norm > 0.1 > rounds[-1].weight_norm == rounds[-2].weight_norm
    )
    assert rounds[-2].change >= 0.01 > rounds[-1].change == model.last_change


def test_session_reports_every_stage(spark, data_dir):
    report = defaultdict(dict)
    for stage, round_no, party_id, metric, value in queries.federated_session_job(
        spark, data_dir
    ).collect():
        report[stage, metric][round_no, party_id] = value
    parties = matrices(data_dir)
    assert report["party_shapes", "num_samples"] == {
        (None, party): len(rows) for party, rows in parties.items()
    }
    assert len(report["fixed_rounds", "weight_norm"]) == 3
    assert all(
        0 < norm < 0.01 for norm in report["fixed_rounds", "weight_norm"].values()
    )
    assert set(report["round_analysis", "gradient_norm"]) == {
        (n, party) for n in (1, 2) for party in parties
    }
    assert 0 < report["plain_average", "gradient_norm"][None, None] < 0.1
    norms = [norm for _, norm in sorted(report["convergence", "weight_norm"].items())]
    assert 2 <= len(norms) <= 10 and norms[-1] < norms[0] / 20


def test_prediction_noise_is_normally_distributed(spark, any_dir):
    exact = {
        row["sample_id"]: WARM_START_WEIGHTS @ row["features"]
        for row in read_valid_sample_rows(any_dir)
    }
    rows = queries.noisy_linear_predictions(spark, any_dir).collect()
    assert sorted(row.sample_id for row in rows) == sorted(exact)
    noise = np.array([row.prediction - exact[row.sample_id] for row in rows])
    error_scale = 1 / math.sqrt(len(rows))
    assert np.abs(noise).max() < 0.8
    assert abs(noise.mean()) < 0.6 * error_scale
    assert abs((noise**2).mean() - 0.01) < 0.09 * error_scale
    assert abs((np.abs(noise) < 0.1).mean() - 0.6827) < 3 * error_scale


def test_sampled_gradient_approximates_full_gradient(spark, any_dir):
    pooled = np.vstack(list(matrices(any_dir).values()))
    terms = pooled * (pooled @ WARM_START_WEIGHTS)[:, None]
    rows = sorted(queries.sampled_gradient_estimate(spark, any_dir).collect())
    assert [row[:2] for row in rows] == [(pos, len(pooled)) for pos in range(5)]
    for (_, population_size, sample_size, estimate), values in zip(rows, terms.T):
        assert (
            abs(sample_size - population_size / 10)
            <= 2 * math.sqrt(population_size) + 5
        )
        assert abs(estimate - values.mean()) <= 6 * values.std() / math.sqrt(
            sample_size
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    parties = {
        party: np.sort(matrix, axis=0) for party, matrix in matrices(any_dir).items()
    }
    rows = queries.approx_feature_quantiles(spark, any_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 25 * len(parties)
    for party, pos, pct, num_samples, estimate in rows:
        ranks = np.flatnonzero(parties[party][:, pos] == estimate) + 1
        assert num_samples == len(parties[party])
        assert np.abs(ranks - num_samples * pct / 100).min() <= 0.005 * num_samples + 1
