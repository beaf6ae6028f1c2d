"""Tests for the permutation index, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from partyframe.llm import neighbours, queries
from partyframe.llm.neighbours import build_index, nearest_of_each_length, search
from tests.support import assert_same_rows, get_physical_plan, read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors):
    """Validate the ranks and scores of the search results and return recall@10."""
    hits = 0
    for query_id in {row.query_id for row in results}:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-14
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(results)


def test_recall_on_embeddings_table(spark, data_dir):
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    results = queries.nearest_neighbours(spark, data_dir).collect()
    assert {row.query_id for row in results} == set(range(0, len(rows), 100))
    assert compute_recall(results, np.array([row["embedding"] for row in rows])) >= 0.95


def test_recall_across_segments_with_dense_cluster_and_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 32))
    vectors[::3] = vectors[0] + vectors[::3] / 100
    vectors[1::6] = vectors[1]
    vectors += 1e6
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    index = build_index(df, num_pivots=512, prefix=64, segment_rows=2000)
    results = search(index, df.filter("vec_id % 47 = 0")).collect()
    assert index.num_segments == 3 and len(results) == 1280
    assert compute_recall(results, vectors) >= 0.95


def test_segments_probed_per_query_grow_sublinearly_on_clustered_data(
    spark, monkeypatch
):
    def route_spy(*args):
        routes.append(original_route(*args))
        return routes[-1]

    original_route = neighbours._route
    routes = []
    avg_probes = []
    monkeypatch.setattr(neighbours, "_route", route_spy)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(100, 16)) * 10
    for size in (5000, 50_000):
        vectors = centres[rng.integers(len(centres), size=size)] + rng.normal(
            size=(size, 16)
        )
        df = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": list(vectors)})
        )
        routes.clear()
        results = search(
            build_index(df, segment_rows=500), df.filter("vec_id % 100 = 0")
        ).collect()
        assert len(results) == size / 10 and compute_recall(results, vectors) >= 0.95
        avg_probes.append(
            sum(row.visitors for route_df in routes for row in route_df.collect())
            / (size / 100)
        )
    assert avg_probes[1] <= min(2.5 * avg_probes[0], 3), avg_probes


def test_segment_pruning_and_parallel_search_match_brute_force(spark):
    # Use integer grid points to produce many duplicates and ties.
    vectors = np.random.default_rng(2).integers(1, 30, size=(600, 2)).astype(float)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (query, rank, vec_id)
        for query, ids in enumerate(nearest)
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert_same_rows(
        search(build_index(df, num_pivots=40, segment_rows=9), df).drop("score"),
        expected,
    )


@pytest.mark.parametrize("prefix", [1, 15, 16, 256])
def test_inverted_index_computes_exact_footrule_distances(prefix):
    query, *permutations = (
        np.random.default_rng(prefix).random((41, 300)).argsort(axis=1)
    )
    pivot_ids = np.ravel([permutation[:prefix] for permutation in permutations])
    by_pivot = np.argsort(pivot_ids, kind="stable")
    offsets = np.searchsorted(pivot_ids[by_pivot], np.arange(301))
    segment = neighbours._Segment(
        prefix, np.arange(40), np.ones((40, 1)), offsets, *np.divmod(by_pivot, prefix)
    )
    query_ranks, *row_ranks = np.minimum(
        np.argsort([query, *permutations], axis=1), prefix
    )
    assert (
        segment.footrule(query[:prefix]).tolist()
        == np.abs(row_ranks - query_ranks).sum(axis=1).tolist()
    )


def test_empty_index_returns_no_results(spark):
    df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert search(build_index(df.limit(0)), df).collect() == []


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, None],
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    df = df.selectExpr("*", "1 AS vector", "2 AS segment", "3 AS score")
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 4, 3.0),
        (3, 1, 1, 3.0),
        (3, 2, 4, 6.0),
        (4, 1, 1, 3.0),
        (4, 2, 3, 6.0),
    ]
    assert_same_rows(search(build_index(df, segment_rows=2), df), expected)


@pytest.mark.parametrize("scale", [1.0, 1 + 1e-12, 1e100, 1e-100])
def test_scores_keep_double_precision_across_scales(spark, scale):
    first = np.array([2.0**30, 1.0]) * scale
    second = np.array([0.5, 3.0]) * scale
    df = spark.createDataFrame([(0, first.tolist()), (1, second.tolist())], SCHEMA)
    distance = math.sqrt(np.square(first - second).sum())
    assert sorted(search(build_index(df), df).collect()) == [
        (0, 1, 1, distance),
        (1, 1, 0, distance),
    ]


def test_build_index_shuffles_vectors_once(spark, data_dir):
    index = build_index(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assert (
        get_physical_plan(index.segments).partition("\n\n")[0].count(" Exchange") == 1
    )


def test_vectors_only_match_neighbours_of_same_dimension(spark):
    df = spark.createDataFrame(
        enumerate([[1.0], [3.0], [7.0], [1.0, 1.0], [4.0, 5.0], None]), SCHEMA
    )
    expected = [
        (0, 1, 1, 2.0),
        (1, 1, 0, 2.0),
        (2, 1, 1, 4.0),
        (3, 1, 4, 5.0),
        (4, 1, 3, 5.0),
    ]
    assert_same_rows(nearest_of_each_length(df, df, k=1), expected)
    with pytest.raises(ValueError, match="differ in length"):
        build_index(df)


def test_single_row_has_no_neighbours(spark):
    df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert search(build_index(df), df).collect() == []
