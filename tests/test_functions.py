import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline, lit

from partyframe.functions import randomness, vectors
from partyframe.functions.integers import exact_mean, exact_sum, narrow
from partyframe.functions.labels import short_id, worker_label
from partyframe.functions.records import entries_to_map, leaves
from tests.support import INT64_MAX, INT64_MIN, assert_same_rows


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "values",
    [
        [1, -70000, None],
        [INT64_MAX, INT64_MAX, 5],
        [INT64_MIN, INT64_MIN],
        [INT64_MAX, 3, INT64_MIN],
    ],
)
def test_sums_and_means_are_exact_beyond_64_bits(spark, values):
    x = col("x")
    non_null = [value for value in values if value is not None]
    df = spark.createDataFrame([(value,) for value in values], "x bigint")
    total, int64_total, mean = df.agg(
        exact_sum(x), narrow(exact_sum(x)), exact_mean(x)
    ).first()
    assert total == sum(non_null)
    assert int64_total == (
        sum(non_null) if INT64_MIN <= sum(non_null) <= INT64_MAX else None
    )
    assert mean == pytest.approx(sum(non_null) / len(non_null), rel=1e-15)


def test_vector_arithmetic(spark):
    a = vectors.literal([3, 4])
    b = vectors.literal([1, -2])
    df = spark.range(1).select(
        vectors.element_sum(a),
        vectors.norm(a),
        vectors.dot(a, b),
        vectors.dot_constant(a, [1, -2]),
        vectors.add_scaled(a, b, -0.5),
        vectors.distance(a, b),
        vectors.divide(a, 2),
        vectors.filled(1, 3),
    )
    assert_same_rows(
        df,
        [
            (
                7.0,
                5.0,
                -5.0,
                -5.0,
                [2.5, 5.0],
                math.sqrt(40),
                [1.5, 2.0],
                [1.0, 1.0, 1.0],
            )
        ],
    )


@pytest.mark.parametrize("width", [0, 1, 3, vectors.UNROLLED_WIDTH + 1])
def test_vector_length_mismatch_raises(spark, width):
    with pytest.raises(PySparkException, match="differ in length"):
        evaluate_column(
            spark, vectors.dot_constant(vectors.literal([1, 2]), [1.0] * width)
        )


def test_all_finite_rejects_null_nan_and_infinity(spark):
    cases = [([], True), ([0.0, 1e308], True), (None, False)]
    cases += [
        ([1.0, invalid_value], False)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    df = spark.createDataFrame(cases, "v array<double>, expected boolean")
    assert all(
        actual is expected
        for actual, expected in df.select(
            vectors.all_finite(df.v), "expected"
        ).collect()
    )


@pytest.mark.parametrize("width", [3, vectors.UNROLLED_WIDTH + 1])
def test_weighted_sum_of_narrow_and_wide_vectors(spark, width):
    matrix = np.random.default_rng(0).normal(size=(20, width))
    weights = np.arange(20) - 5.0
    df = spark.createDataFrame(
        zip(matrix.tolist(), weights.tolist()), "v array<double>, w double"
    )
    assert df.agg(vectors.weighted_sum(df.v, df.w, width)).first()[0] == pytest.approx(
        weights @ matrix
    )


def test_keyed_draws_are_independent_standard_normals(spark):
    draws = (
        spark.range(20_000)
        .select(randomness.normal_vector(3, 7, col("id")).alias("v"))
        .toArrow()["v"]
    )
    matrix = np.array(draws.to_pylist())
    assert np.abs(matrix.mean(axis=0)).max() < 0.04
    assert np.abs(np.cov(matrix.T) - np.eye(3)).max() < 0.05
    assert abs(np.corrcoef(matrix[:-1, 0], matrix[1:, 0])[0, 1]) < 0.04
    assert (np.abs(matrix) < 1).mean() == pytest.approx(0.6827, abs=0.01)


def test_keyed_draws_depend_on_seed_not_partitioning(spark):
    def draw_uniform(seed, num_partitions):
        df = spark.range(50).repartition(num_partitions)
        return dict(df.select("id", randomness.uniform(seed, df.id)).collect())

    assert draw_uniform(1, 1) == draw_uniform(1, 7) != draw_uniform(2, 7)


def test_labels(spark):
    assert (
        evaluate_column(spark, worker_label(lit(2), lit(-7))) == "Worker-2 processed -7"
    )
    assert evaluate_column(spark, short_id(lit("\U0001f331" * 9))) == "\U0001f331" * 8


def test_leaves_flattens_nested_struct(spark):
    schema = "r struct<numbers: array<bigint>, attrs: array<struct<key: string, value: string>>, scalar: bigint>"
    attrs = [("k", "old"), None, (None, "lost"), ("j", None), ("k", "new")]
    df = spark.createDataFrame([(([1, None], attrs, 42),), (None,)], schema)
    df = df.select(df.r.withField("attrs", entries_to_map(df.r.attrs)).alias("r"))
    expected = [
        ("numbers", "0", "1"),
        ("numbers", "1", None),
        ("attrs", "k", "new"),
        ("attrs", "j", None),
    ]
    actual = df.select(inline(leaves(df.r, df.schema["r"].dataType)))
    assert_same_rows(actual, [*expected, ("scalar", "", "42")])
