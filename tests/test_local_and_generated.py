import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from partyframe.errors import TooLargeError
from partyframe.federated.samples import party_shapes
from partyframe.plans import datasets
from partyframe.plans.user_functions import doubled_ids
from partyframe.sources.generated import (
    run_generator,
    generate_samples,
    range_rows,
    range_tensors,
)
from partyframe.sources.local import (
    from_arrow,
    from_items,
    from_numpy,
    from_pandas,
    collect_as_arrow,
)
from tests.support import INT64_MAX, assert_same_rows, read_rows

PARTY_SCHEMA = "party_id string, num_samples bigint, dim int"


def test_schema_is_inferred_from_all_records(spark):
    items = [
        {"z": 1, "none": None},
        {"z": INT64_MAX, "ratio": 1, "inner": {"tags": ["a"]}},
        {"ratio": 0.5},
    ]
    df = from_items(spark, items, row_no="place")
    assert df.schema.simpleString() == (
        "struct<place:bigint,z:bigint,none:string,ratio:double,inner:struct<tags:array<string>>>"
    )
    assert_same_rows(
        df.select("place", "z", "ratio"),
        [(0, 1, None), (1, INT64_MAX, 1.0), (2, None, 0.5)],
    )


def test_pandas_arrow_and_numpy_conversions_preserve_values(spark):
    columns = {"number": [1, 2, 3], "letter": ["a", "b", "c"]}
    assert_same_rows(
        from_pandas(spark, pd.DataFrame(columns, index=[7, 8, 9])),
        zip(*columns.values()),
    )
    assert_same_rows(from_arrow(spark, pa.table(columns)), zip(*columns.values()))
    assert_same_rows(
        from_numpy(spark, np.array([0.5, math.nan])), [(0.5,), (math.nan,)]
    )
    assert_same_rows(
        from_numpy(spark, np.arange(6).reshape(2, 3).T, "no"),
        [(0, [0, 3]), (1, [1, 4]), (2, [2, 5])],
    )
    assert_same_rows(
        from_numpy(spark, np.arange(4).reshape(1, 2, 2)), [([0, 1, 2, 3], [2, 2])]
    )


def test_collect_as_arrow_enforces_max_rows(spark):
    assert collect_as_arrow(spark.range(3), max_rows=3).num_rows == 3
    with pytest.raises(TooLargeError):
        collect_as_arrow(spark.range(4), max_rows=3)


def test_ranges_and_tensors(spark):
    assert range_rows(spark, 1_000_000).agg(F.sum("id")).first()[0] == 499_999_500_000
    assert range_rows(spark, 0).isEmpty()
    assert_same_rows(
        range_tensors(spark, 2, shape=(2, 3)),
        [(0, [2, 3], [0] * 6), (1, [2, 3], [1] * 6)],
    )


def test_generator_runs_once_per_input_row(spark):
    def generate_letters(word):
        yield from ({"letter": letter} for letter in word)

    calls = spark.createDataFrame([(1, "ab"), (2, "")], "call int, word string")
    assert_same_rows(
        run_generator(calls, generate_letters, ["word"], "letter string"),
        [(1, "a"), (1, "b")],
    )


def test_large_generator_is_split_across_tasks(spark):
    calls = from_items(spark, [{"n": 45_001}])
    df = run_generator(
        calls, doubled_ids, ["n"], "id bigint, doubled bigint", length="n"
    )
    result = df.withColumn("task", spark_partition_id()).toArrow()
    assert sorted(result["doubled"].to_pylist()) == list(range(0, 90_002, 2))
    assert max(Counter(result["task"].to_pylist()).values()) <= 20_000


def test_generated_samples_have_requested_shape(spark):
    parties = [
        ("a", 800, None),
        ("b", None, 3),
        ("flat", 5, 0),
        ("none", 0, 5),
        ("long", 25_000, 1),
    ]
    shapes = party_shapes(
        generate_samples(spark.createDataFrame(parties, PARTY_SCHEMA))
    )
    assert_same_rows(
        shapes, [("a", 800, 10, 0), ("b", 1000, 3, 0), ("long", 25_000, 1, 0)]
    )


def test_generated_features_depend_only_on_party_id(spark):
    def generate_features(*parties):
        rows = generate_samples(
            spark.createDataFrame([(party, 3, 2) for party in parties], PARTY_SCHEMA)
        ).collect()
        return {
            party: [row.features for row in sorted(rows) if row.party_id == party]
            for party in parties
        }

    features_by_party = generate_features("a", "A", "")
    assert features_by_party["a"] == generate_features("a")["a"]
    assert features_by_party["a"] != features_by_party["A"] != features_by_party[""]


def test_synthetic_samples_match_source_counts_and_are_standard_normal(spark, any_dir):
    sample_counts = Counter(
        row["party_id"] for row in read_rows(any_dir, "party_samples")
    )
    dims = {
        row["party_id"]: 10 if row["dim"] is None else row["dim"]
        for row in read_rows(any_dir, "parties")
    }
    rows = datasets.generate_party_samples(spark, any_dir).collect()
    assert_same_rows(
        [(row.party_id, row.sample_no, row.dim, len(row.features)) for row in rows],
        [
            (party, i, dim, dim)
            for party, dim in dims.items()
            if dim > 0
            for i in range(sample_counts[party])
        ],
    )
    features_by_party = defaultdict(list)
    for row in rows:
        features_by_party[row.party_id] += row.features
        features_by_party[None] += row.features
    for values in (
        np.array(values) for values in features_by_party.values() if len(values) >= 1000
    ):
        std_error = 1 / math.sqrt(len(values))
        assert abs(values.mean()) < 6 * std_error
        assert abs((values**2).mean() - 1) < 9 * std_error
        assert abs((np.abs(values) < 1).mean() - 0.6827) < 3 * std_error


def test_every_sample_gets_a_uniform_draw(spark, any_dir):
    rows = datasets.uniform_random_column(spark, any_dir).collect()
    samples = read_rows(any_dir, "party_samples")
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["sample_id"], row["party_id"]) for row in samples],
    )
    draws_by_group = defaultdict(list)
    for row in rows:
        draws_by_group["party", row.party_id].append(row.draw)
        draws_by_group["all"].append(row.draw)
    for draws in map(np.sort, draws_by_group.values()):
        assert 0 <= draws[0] and draws[-1] < 1
        assert np.abs(draws - np.arange(len(draws)) / len(draws)).max() < 3 / math.sqrt(
            len(draws)
        )
