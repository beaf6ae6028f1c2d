"""Peak memory usage of training tasks. Task functions run in the test process to measure Arrow allocations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from partyframe.federated.blocks import condense as condense_samples
from partyframe.federated.reducers import MEDIAN, combine
from partyframe.plans import training as queries
from tests.awkward_tables import write_table

BATCH_ROWS, NUM_BATCHES = 10_000, 150
MANY_PARTIES = 100_000


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(0)
    samples = [
        (i, f"party-{i % 2}", rng.normal(size=5).tolist(), 1.0, None) for i in range(20)
    ]
    write_table(tables_dir, "party_samples", samples)
    write_table(tables_dir, "model_specs", [(1, 5, 1, 0.1, None)])
    return str(tables_dir)


def capture_sample_reader(spark, monkeypatch, query, tables_dir):
    """Return the first function the query passes to ``mapInArrow`` and one batch of its input samples."""
    captured = []

    def capture(df, func, schema):
        captured.extend([func, df.toArrow().combine_chunks().to_batches()[0]])
        raise InterruptedError

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", capture)
    with pytest.raises(InterruptedError):
        query(spark, tables_dir)
    return captured


@pytest.mark.parametrize(
    "query",
    [
        queries.federated_regression_fit,
        queries.federated_training_job,
        queries.federated_train_specs,
        queries.federated_train_plain_mean,
        queries.federated_median_convergence,
        queries.federated_holdout_predictions,
    ],
)
def test_condense_memory_is_bounded_with_many_samples(
    spark, monkeypatch, tables, query
):
    condense, samples = capture_sample_reader(spark, monkeypatch, query, tables)
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for _ in range(NUM_BATCHES):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield samples.take(np.arange(BATCH_ROWS) % len(samples))

    blocks = pa.Table.from_batches(condense(generate_batches()))
    assert max(allocated_bytes) < 8 << 20
    matrix = np.array(samples["row"].to_pylist())
    factors = np.frombuffer(b"".join(blocks["cells"].to_pylist())).reshape(
        -1, matrix.shape[1]
    )
    assert sum(blocks["num_samples"].to_pylist()) == BATCH_ROWS * NUM_BATCHES
    assert factors.T @ factors == pytest.approx(
        matrix.T @ matrix * (BATCH_ROWS * NUM_BATCHES / len(matrix))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.federated_training_job,
        queries.federated_train_plain_mean,
        queries.federated_median_convergence,
        queries.federated_holdout_predictions,
    ],
)
def test_condense_memory_is_bounded_with_many_parties(
    spark, monkeypatch, tables, query
):
    condense, samples = capture_sample_reader(spark, monkeypatch, query, tables)
    matrix = np.array(samples["row"].to_pylist())
    rows_per_party = 6
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for row_indices in np.arange(MANY_PARTIES * rows_per_party).reshape(
            -1, BATCH_ROWS
        ):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            party_ids = pa.array(row_indices % MANY_PARTIES).cast(pa.string())
            yield samples.take(row_indices % len(samples)).set_column(
                0, "party_id", party_ids
            )

    sample_counts = np.zeros(MANY_PARTIES, int)
    gram_matrix = 0
    for blocks in condense(generate_batches()):
        np.add.at(
            sample_counts,
            blocks["party_id"].cast(pa.int64()).to_numpy(),
            blocks["num_samples"].to_numpy(),
        )
        factors = np.frombuffer(b"".join(blocks["cells"].to_pylist())).reshape(
            -1, matrix.shape[1]
        )
        gram_matrix += factors.T @ factors
    assert max(allocated_bytes) < 8 << 20
    assert (sample_counts == rows_per_party).all()
    assert gram_matrix == pytest.approx(
        matrix.T @ matrix * (sample_counts.sum() / len(matrix))
    )


def test_condense_returns_one_factor_block_per_party_when_task_buffer_overflows(spark):
    rng = np.random.default_rng(0)
    matrices = {str(i): rng.normal(size=(1 + i % 7, 2 + i % 3)) for i in range(40_000)}
    rows = pa.Table.from_pylist(
        [
            {"party_id": party, "features": row}
            for party, x in matrices.items()
            for row in x
        ]
    )
    samples_df = spark.createDataFrame(rows.take(rng.permutation(len(rows)))).coalesce(
        1
    )

    blocks = condense_samples(samples_df, [2, 3, 4]).toArrow().to_pylist()
    assert sorted(block["party_id"] for block in blocks) == sorted(matrices)
    for block in blocks:
        matrix = matrices[block["party_id"]]
        factor = np.frombuffer(block["cells"]).reshape(-1, block["width"])
        assert (block["num_samples"], len(factor)) == (len(matrix), min(matrix.shape))
        assert factor.diagonal().min() >= 0
        assert abs(factor.T @ factor - matrix.T @ matrix).max() < 1e-12


def test_median_is_exact_without_loading_all_parties_into_one_task(spark):
    def size_limited_median(updates):
        if len(updates.party_ids) > MANY_PARTIES:
            raise MemoryError(f"one task was given {len(updates.party_ids)} parties")
        return MEDIAN(updates)

    sizes = [2 * MANY_PARTIES + 2, 7]
    gradients = np.random.default_rng(0).normal(size=(sum(sizes), 5))
    gradients[:, 1], gradients[::3, 2] = gradients[:, 1].round(), np.inf
    updates = {
        "candidate": np.repeat([0, 1], sizes),
        "party_id": np.arange(sum(sizes)).astype(str),
        "gradient": gradients.tolist(),
        "num_samples": np.ones(sum(sizes), int),
    }
    medians = combine(
        spark.createDataFrame(pa.table(updates)),
        replace(MEDIAN, rule=size_limited_median),
        len(sizes),
    )
    assert medians.tolist() == [
        np.median(group, axis=0).tolist() for group in np.split(gradients, sizes[:1])
    ]
