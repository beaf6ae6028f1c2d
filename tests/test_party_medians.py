"""Tests for exact medians of a party processed by a single task. The task function runs in the test process."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from partyframe.federated.parties import BlockPlacement, UpdateRequest
from partyframe.federated.rules import LocalData, MedianOverSamples
from partyframe.plans.training import clipped_median_update


def gradients(rule, matrix, candidates, rows_per_block):
    def generate_batches():
        for offset in range(0, len(matrix), rows_per_block):
            rows = matrix[offset : offset + rows_per_block]
            block = {
                "party_id": "a",
                "width": rows.shape[1],
                "num_samples": len(rows),
                "stream": 7,
            }
            yield pa.RecordBatch.from_pylist([block | {"cells": rows.tobytes()}])

    stub_df = SimpleNamespace(
        mapInArrow=lambda function, schema: pa.Table.from_batches(
            function(generate_batches())
        )
    )
    return (
        UpdateRequest(rule, candidates, False, [0, 1])
        .answers(BlockPlacement(stub_df))["gradient"]
        .to_pylist()
    )


def test_task_holds_single_copy_of_party_terms_in_memory():
    matrix = np.random.default_rng(0).normal(size=(400_000, 5))
    weights = np.arange(1.0, 6.0)
    tracemalloc.start()
    try:
        (gradient,) = gradients(clipped_median_update, matrix, weights[None], 5000)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.6 * matrix.nbytes
    assert (
        gradient
        == clipped_median_update(
            LocalData(matrix, None, len(matrix)), weights
        ).gradient.tolist()
    )


@pytest.mark.parametrize("size", [1, 2, 10, 11])
def test_blockwise_medians_match_full_matrix_with_noise_and_non_finite_terms(size):
    rule = MedianOverSamples(
        lambda data, weights: data.features * weights
        + data.random.random(data.features.shape)
    )
    matrix = np.random.default_rng(size).normal(size=(size, 3))
    candidates = np.array([[1.0, 2, 3], [-1, 1, 1]])
    matrix[0, :2] = np.nan, np.inf
    full_data = LocalData(matrix, None, size, np.random.default_rng([0, 1, 7]))
    np.testing.assert_array_equal(
        gradients(rule, matrix, candidates, 3),
        [rule(full_data, weights)[0] for weights in candidates],
    )
