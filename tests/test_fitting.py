from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import permutations

import numpy as np
import pytest

from partyframe.federated.coordinator import AggregatedUpdate, Coordinator
from partyframe.federated.fitting import compare_local_and_global_models, minimize
from partyframe.federated.rules import LocalData, LocalRule, LocalUpdate, least_squares
from partyframe.jobs import supervised
from partyframe.plans import training as queries
from partyframe.plans.training import LOW_LOG_LOSS, logistic_update
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, make_samples_df, read_valid_sample_rows


def to_features_and_labels(rows):
    return np.array([row["features"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def fit_reference_weights(features, labels):
    scales = np.maximum(np.abs(features).max(axis=0), 1e-300)
    return np.linalg.lstsq(features / scales, labels)[0] / scales


def mse(features, labels, weights):
    return float(np.mean((features @ weights - labels) ** 2))


def log_loss(features, labels, weights):
    return float(
        np.mean(np.logaddexp(0, np.where(labels > 0, -1, 1) * (features @ weights)))
    )


def test_regression_matches_least_squares_solution(spark, any_dir):
    features, labels = to_features_and_labels(
        read_valid_sample_rows(any_dir, labelled=True)
    )
    reference_weights = fit_reference_weights(features, labels)
    expected = [
        (pos, weight, len(labels), mse(features, labels, reference_weights))
        for pos, weight in enumerate(reference_weights.tolist())
    ]
    assert_same_rows(
        queries.federated_regression_fit(spark, any_dir), expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "case",
    [
        "wild scales",
        "redundant",
        "nearly redundant",
        "exact and huge",
        "two rows",
        "zeros",
    ],
)
def test_regression_handles_numerical_edge_cases(spark, case):
    rng = np.random.default_rng(0)
    base_features = rng.normal(size=(200, 3))
    labels = base_features @ [1, -2, 3] + rng.normal(0, 0.1, 200)
    features, labels = {
        "wild scales": (base_features * [1e-9, 1, 1e9], labels * 1e14),
        "redundant": (base_features[:, [0, 0, 2]] * [1, 3, 0], labels),
        "nearly redundant": (
            base_features @ [[1, 1, 0], [0, 1e-5, 0], [0, 0, 1]],
            labels,
        ),
        "exact and huge": (base_features, base_features @ [1e6, 2e6, 3e6]),
        "two rows": (base_features[:2] + 1e4, labels[:2] * 1e6),
        "zeros": (base_features * 0, labels),
    }[case]
    samples_df = make_samples_df(
        spark, {"P": np.column_stack([features, labels])}, labelled=True
    )
    fit = minimize(Coordinator.for_least_squares(samples_df, 3, labelled=True), 3)
    assert (
        mse(features, labels, fit.weights)
        <= 1.0001 * mse(features, labels, fit_reference_weights(features, labels))
        + 1e-10
    )
    assert len(fit.losses) <= 8


def test_underdetermined_fit_returns_minimum_norm_solution(spark):
    rows = np.array([[1.0, 20.0, 0.5, 3.0], [2.0, -10.0, 0.1, 1.0]])
    fit = minimize(
        Coordinator.for_least_squares(
            make_samples_df(spark, {"P": rows}, labelled=True), 3, labelled=True
        ),
        3,
    )
    assert fit.weights == pytest.approx(np.linalg.pinv(rows[:, :-1]) @ rows[:, -1])


def test_holdout_model_trains_only_on_samples_before_cutoff(spark, any_dir):
    def is_holdout(row):
        return (row["collected_at"] or datetime.min) >= datetime(2025, 3, 24)

    reference_weights = fit_reference_weights(
        *to_features_and_labels(
            [
                row
                for row in read_valid_sample_rows(any_dir, labelled=True)
                if not is_holdout(row)
            ]
        )
    )
    expected = {
        row["sample_id"]: reference_weights @ row["features"]
        for row in filter(is_holdout, read_valid_sample_rows(any_dir))
    }
    rows = queries.federated_holdout_predictions(spark, any_dir).collect()
    assert {row.sample_id: row.prediction for row in rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_empty_training_set_predicts_zero_and_reports_error_metrics(
    spark, tmp_path, output
):
    rows = [
        (sample_id, "a", [1.0] * 5, label, datetime(2025, 3, 25))
        for sample_id, label in enumerate([3.0, None])
    ]
    samples_path = write_table(tmp_path, "party_samples", rows)
    assert_same_rows(
        supervised.run_holdout(spark, samples_path, output, "2025-03-24").select(
            "prediction"
        ),
        [(0.0,)] * 2,
    )
    assert_same_rows(StoredTable(spark, output, "errors").read(), [("a", 2, 1, 9.0)])


def test_local_and_global_mse_match_reference(spark, any_dir):
    rows = read_valid_sample_rows(any_dir, labelled=True)
    rows_by_party = defaultdict(list)
    for row in rows:
        rows_by_party[row["party_id"]].append(row)
    global_weights = fit_reference_weights(*to_features_and_labels(rows))
    expected = [
        (
            party,
            len(party_rows),
            mse(*to_features_and_labels(party_rows), global_weights),
            mse(
                *to_features_and_labels(party_rows),
                fit_reference_weights(*to_features_and_labels(party_rows))
            ),
        )
        for party, party_rows in rows_by_party.items()
        if len(party_rows) >= 20
    ]
    assert_same_rows(queries.party_local_versus_shared(spark, any_dir), expected)


def test_mse_of_near_perfect_fit_retains_precision(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    labels_by_party = {
        "close": features @ [3, 4] + rng.normal(0, 1e-9, 200),
        "loose": rng.normal(size=200),
    }
    samples_df = make_samples_df(
        spark,
        {party: np.column_stack([features, y]) for party, y in labels_by_party.items()},
        labelled=True,
    )
    actual_mse = {
        row.party_id: row.local_mse
        for row in compare_local_and_global_models(samples_df, 2).collect()
    }
    expected_mse = {
        party: mse(features, y, fit_reference_weights(features, y))
        for party, y in labels_by_party.items()
    }
    assert actual_mse == pytest.approx(expected_mse, rel=1e-4, abs=0)


def test_classifier_minimizes_log_loss(spark, any_dir):
    features, labels = to_features_and_labels(
        read_valid_sample_rows(any_dir, labelled=True)
    )
    reference_weights = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ reference_weights))
        reference_weights -= np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (probs - (labels > 0)),
        )
    rows = sorted(queries.federated_custom_classifier(spark, any_dir).collect())
    assert rows[0].total_samples == len(labels)
    assert rows[0].log_loss == pytest.approx(
        log_loss(features, labels, [row.weight for row in rows])
    )
    assert rows[0].log_loss < log_loss(features, labels, reference_weights) + 1e-3


@pytest.mark.parametrize("case", ["separable", "far outlier"])
def test_classifier_handles_separable_data_and_outliers(spark, case):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0])
    features = rng.normal(size=(300, 2))
    labels = features @ true_weights
    if case == "far outlier":
        labels += rng.logistic(size=300)
        features[0], labels[0] = [1e5, 0], 1
    samples_df = make_samples_df(
        spark, {"P": np.column_stack([features, labels])}, labelled=True
    ).coalesce(1)
    fit = minimize(
        Coordinator.for_rule(samples_df, logistic_update, labelled=True),
        2,
        target_loss=LOW_LOG_LOSS,
    )
    max_loss = (
        LOW_LOG_LOSS
        if case == "separable"
        else log_loss(features, labels, true_weights)
    )
    assert log_loss(features, labels, fit.weights) <= max_loss


@pytest.mark.parametrize("case", ["start and end times", "one huge row"])
def test_minimize_converges_on_ill_conditioned_features(spark, case):
    rng = np.random.default_rng(0)
    true_weights = np.array([1, -1, 0.5, 0.5, 0.5])
    features = rng.normal(size=(2000, 5))
    labels = features @ true_weights + rng.normal(0, 0.1, 2000)
    if case == "one huge row":
        features[0] *= 1e9
        labels[0] = features[0] @ true_weights
    else:
        features[:, :2] += 1.7e9
    samples_df = make_samples_df(
        spark, {"P": np.column_stack([features, labels])}, labelled=True
    ).coalesce(1)
    regression = minimize(
        Coordinator.for_least_squares(samples_df, 5, labelled=True), 5
    )
    assert 2 * regression.losses[-1] == pytest.approx(
        mse(features, labels, regression.weights), rel=1e-5
    )
    assert regression.converged and mse(features, labels, regression.weights) <= mse(
        features, labels, true_weights
    )
    classifier = minimize(
        Coordinator.for_rule(samples_df, logistic_update, labelled=True), 5, linear=True
    )
    assert classifier.converged
    assert (
        log_loss(features, labels, classifier.weights)
        <= log_loss(features, labels, 18 * true_weights)
        < 0.05
    )


@dataclass(frozen=True)
class FakeCoordinator:
    """In-memory coordinator that lets tests run hundreds of fits without launching Spark jobs."""

    data: LocalData
    rule: LocalRule

    def ask(self, candidates, round_no=1):
        gradients, sample_counts, losses = zip(
            *(self.rule(self.data, weights) for weights in candidates)
        )
        return AggregatedUpdate(np.array(gradients), np.array(losses), sample_counts[0])


def test_minimize_handles_small_problems_with_extreme_scales_or_offsets():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        num_samples = rng.choice([1, 3, 6, 12, 30])
        features = rng.normal(size=(num_samples, 5))
        labels = features @ rng.normal(size=5) + rng.choice([0, 0.1, 1]) * rng.normal(
            size=num_samples
        )
        column_scales = 10.0 ** rng.integers(-6, 7, 5)
        row_scales = 10.0 ** rng.integers(-2, 3, (num_samples, 1))
        features = [
            features + column_scales,
            features * column_scales,
            features * row_scales,
        ][seed % 3]
        data = LocalData(features, labels, num_samples)
        regression = minimize(FakeCoordinator(data, least_squares()), 5, linear=True)
        min_mse = mse(features, labels, fit_reference_weights(features, labels))
        assert mse(features, labels, regression.weights) <= 1.01 * min_mse + 1e-9, seed
        classifier = minimize(
            FakeCoordinator(data, logistic_update),
            5,
            linear=True,
            target_loss=LOW_LOG_LOSS,
        )
        assert (
            log_loss(features, labels, classifier.weights)
            <= reference_min_log_loss(features, labels) + 0.03
        ), seed


def test_minimize_handles_underdetermined_problem_with_extreme_feature_scales():
    features = np.array(
        [
            [1e16, 100.1, -0.07294, 9.044e10, 0.739],
            [1e12, 0.01008, -4.105e-6, 1.252e7, 1.568e-4],
            [1e19, 1.009e5, -15.8, 1.062e14, -1176.0],
        ]
    )
    labels = np.array([-0.9, -4.1, -1.7])
    for column_order in permutations(range(5)):
        data = LocalData(features[:, column_order], labels, 3)
        regression = minimize(FakeCoordinator(data, least_squares()), 5, linear=True)
        assert mse(data.features, labels, regression.weights) <= 1e-9, column_order
        classifier = minimize(
            FakeCoordinator(data, logistic_update),
            5,
            linear=True,
            target_loss=LOW_LOG_LOSS,
        )
        assert log_loss(data.features, labels, classifier.weights) <= 0.03, column_order


def reference_min_log_loss(features, labels):
    """Estimate the minimum log loss with iteratively reweighted least squares (IRLS) on the raw samples."""
    signs, weights = np.where(labels > 0, 1, -1), np.zeros(features.shape[1])
    for _ in range(40):
        error_probs = np.exp(-np.logaddexp(0, signs * (features @ weights)))
        sqrt_sample_weights = np.sqrt(error_probs * (1 - error_probs)).clip(min=1e-100)
        direction = fit_reference_weights(
            features * sqrt_sample_weights[:, None],
            signs * error_probs / sqrt_sample_weights,
        )
        candidates = [
            weights + direction * step_size for step_size in (0, 1 / 16, 1 / 4, 1)
        ]
        weights = min(candidates, key=partial(log_loss, features, labels))
    return log_loss(features, labels, weights)


def test_rule_without_loss_trains_and_reports_convergence_status(
    spark, tmp_path, output
):
    def compute_regularized_update(data, weights):
        return LocalUpdate(
            logistic_update(data, weights).gradient + weights / 10, data.num_samples
        )

    rows = np.random.default_rng(0).normal(size=(50, 3))
    samples_path = write_table(
        tmp_path,
        "party_samples",
        [
            (sample_id, "a", row[:2], row[2])
            for sample_id, row in enumerate(rows.tolist())
        ],
    )
    model = supervised.run_custom(
        spark, samples_path, output, compute_regularized_update, 2
    ).first()
    final_gradient = compute_regularized_update(
        LocalData(rows[:, :2], rows[:, 2], 50), np.array(model.weights)
    ).gradient
    assert model.converged and np.abs(final_gradient).max() < 1e-5
    assert (
        not supervised.run_custom(
            spark, samples_path, output, compute_regularized_update, 2, max_rounds=1
        )
        .first()
        .converged
    )
