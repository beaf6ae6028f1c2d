import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, format_string

from partyframe.errors import SchemaMismatchError
from partyframe.jobs import latest_scores, score_preparation, score_report
from partyframe.operators.aggregates import (
    build_hll_sketches,
    estimate_distinct,
    group_aggregate,
)
from partyframe.operators.joins import concat_tagged
from partyframe.operators.loads import split_into_loads
from partyframe.operators.ordering import top_k
from partyframe.operators.overlap import compute_name_overlap
from partyframe.operators.sampling import random_sample
from partyframe.operators.scores import (
    SCORE_COLUMNS,
    add_features,
    ranking_order,
    prepare_scores,
    scale_column,
)
from partyframe.plans import scores, scores_sql
from partyframe.sources.local import from_items
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.support import INT64_MAX, assert_matches_sql, assert_same_rows, read_rows


@pytest.fixture(scope="module")
def two_parties(spark):
    """Return scores for the same 100 people from two parties, with A's scores higher on average than B's."""
    people = spark.range(100).withColumn("name", format_string("person-%d", "id"))
    party_a_scores = people.select(
        col("id").alias("row_id"), "name", (col("id") % 50 + 50).alias("score")
    )
    party_b_scores = people.select(
        (col("id") % 70 + 30).alias("score"), "name", (col("id") + 100).alias("row_id")
    )
    return concat_tagged({"A": party_a_scores, "B": party_b_scores})


def test_scaling_and_features(spark):
    df = from_items(spark, [{"score": score} for score in (50, 80, None, INT64_MAX)])
    assert_same_rows(scale_column(df), [(100,), (160,), (None,), (None,)])
    assert_same_rows(
        add_features(df),
        [(50, 2500, 0), (80, 6400, 1), (None, None, None), (INT64_MAX, None, 1)],
    )
    assert dict(add_features(df).dtypes)["passed"] == "tinyint"
    assert [row.passed for row in add_features(df, flag_type="boolean").collect()] == [
        False,
        True,
        None,
        True,
    ]


def test_features_and_filter_use_doubled_score(two_parties):
    summary = group_aggregate(
        prepare_scores(two_parties), ["party"], statistics=("count", "mean", "min")
    )
    assert_same_rows(summary, [("A", 100, 149.0, 100), ("B", 80, 129.0, 80)])


@pytest.mark.parametrize(
    ("factor", "minimum"), [(1, 80), (3, 80), (3, -4), (2, -INT64_MAX)]
)
def test_prepare_scores_with_custom_factor_and_minimum(spark, factor, minimum):
    raw_scores = [-(2**40), -2, -1, 0, 26, 27, 79, 80, 2**40]
    prepared = prepare_scores(
        from_items(spark, [{"score": score} for score in raw_scores]),
        factor,
        minimum=minimum,
    )
    expected = [
        score * factor
        for score in raw_scores
        if score * factor >= minimum and (score * factor) ** 2 <= INT64_MAX
    ]
    assert_same_rows(
        prepared, [(score, score**2, int(score >= 60)) for score in expected]
    )


def test_grouped_and_overall_statistics(two_parties):
    grouped = group_aggregate(
        two_parties, ["party"], statistics=("rows", "sum", "mean", "max", "min")
    )
    assert_same_rows(
        grouped, [("A", 100, 7450, 74.5, 99, 50), ("B", 100, 5850, 58.5, 99, 30)]
    )
    halved_scores = two_parties.withColumn("score", col("score") / 2)
    assert_same_rows(
        group_aggregate(halved_scores, [], statistics=("rows", "sum", "mean")),
        [(200, 6650.0, 33.25)],
    )
    with pytest.raises(ValueError, match="unknown statistics"):
        group_aggregate(two_parties, [], statistics=("mode",))


def test_ranking_breaks_ties_by_lowest_row_id(two_parties):
    assert [row.row_id for row in top_k(two_parties, ranking_order(), 5).collect()] == [
        49,
        99,
        169,
        48,
        98,
    ]


def test_overlap_is_independent_of_tile_and_block_size(spark, awkward_dir):
    overlap = compute_name_overlap(
        load_table(spark, awkward_dir, "party_scores"),
        parties_per_tile=3,
        rows_per_block=100,
    )
    assert_matches_sql(overlap, scores_sql.NAME_OVERLAP, awkward_dir)


@pytest.mark.parametrize("rows_per_block", [1, 100])
def test_overlap_preserves_precision_when_large_means_cancel(spark, rows_per_block):
    rows = [
        ("a", "x", 2**62 + 1),
        ("a", "y", 90),
        ("a", "z", -(2**62)),
        ("a", "z", -(2**62) - 2),
    ]
    rows += [
        ("b", "x", -INT64_MAX - 1),
        ("b", "y", INT64_MAX),
        ("b", "z", -1),
        ("b", "z", -2),
    ]
    overlap = compute_name_overlap(
        spark.createDataFrame(rows, ["party", "name", "score"]),
        rows_per_block=rows_per_block,
    )
    assert_same_rows(overlap, [("a", "b", 3, 30.0, -2.5 / 3)])


def test_sample_scores_returns_uniform_ten_percent_sample(spark, any_dir):
    population = Counter(
        tuple(row[name] for name in SCORE_COLUMNS)
        for row in read_rows(any_dir, "party_scores")
    )
    sample = Counter(map(tuple, scores.sample_scores(spark, any_dir).collect()))
    assert sample <= population
    for key_fn in (
        lambda row: None,
        lambda row: row[0],
        lambda row: row[1],
        lambda row: row[3],
    ):
        sample_counts = Counter(map(key_fn, sample.elements()))
        for group, size in Counter(map(key_fn, population.elements())).items():
            assert abs(sample_counts[group] - size / 10) <= 2 * math.sqrt(size) + 5


def test_seeded_sample_is_reproducible(spark):
    def sample_ids(df, **options):
        return sorted(random_sample(df, 0.5, **options).collect())

    df = spark.range(200)
    assert sample_ids(df, seed=3) == sample_ids(df, seed=3) != sample_ids(df)
    assert sample_ids(df, seed=3, key=["id"]) == sample_ids(
        df.repartition(5), seed=3, key=["id"]
    )
    assert (random_sample(df, 0).count(), random_sample(df, 1).count()) == (0, 200)


def test_sampled_means_approximate_population_means(spark, any_dir):
    by_party = defaultdict(list)
    for row in read_rows(any_dir, "party_scores"):
        if row["score"] is not None:
            by_party[row["party"]].append(row["score"])
    estimates = scores.sampled_party_means(spark, any_dir).collect()
    assert {row.party: row.num_scores for row in estimates} == {
        party: len(party_scores) for party, party_scores in by_party.items()
    }
    for party, num_scores, sample_size, mean in estimates:
        values = by_party[party]
        assert abs(sample_size - num_scores / 10) <= 2 * math.sqrt(num_scores) + 5
        assert (mean is None) == (sample_size == 0)
        if sample_size:
            tolerance = (
                6 * statistics.pstdev(values) / math.sqrt(sample_size)
                + 12 * (max(values) - min(values)) / sample_size
            )
            assert abs(mean - statistics.mean(values)) <= tolerance
            assert float(min(values)) <= mean <= float(max(values))


def test_distinct_name_estimates(spark, any_dir):
    names = defaultdict(list)
    for row in read_rows(any_dir, "party_scores"):
        names["party", row["party"]].append(row["name"])
        names["all", None].append(row["name"])
    estimates = scores.approx_distinct_names(spark, any_dir).collect()
    assert len(estimates) == len(names)
    for scope, party, num_rows, estimate in estimates:
        assert num_rows == len(names[scope, party])
        assert estimate == pytest.approx(
            len(set(names[scope, party]) - {None}), rel=0.05
        )


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def compute_estimates(num_copies, num_partitions):
        ids = spark.range(0, 30_000 * num_copies, 1, num_partitions)
        df = ids.selectExpr("id % 2 AS party", "string(id % 30000) AS name")
        return (
            estimate_distinct(build_hll_sketches(df, "party", "name"), "party")
            .drop("num_rows")
            .collect()
        )

    assert_same_rows(compute_estimates(1, 1), compute_estimates(3, 7))


def test_preparation_job_quarantines_overflows_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    path = write_table(
        tmp_path,
        "party_scores",
        [(1, "a", "x", 40), (2, "a", "x", 39), (3, "a", "x", -(2**40))],
    )
    score_preparation.run(spark, path, output)
    score_preparation.run(spark, path, output)
    assert_same_rows(
        StoredTable(spark, output, "prepared").read(), [(1, "a", "x", 80, 6400, 1)]
    )
    assert_same_rows(
        StoredTable(spark, output, "overflowing").read(), [(3, "a", "x", -(2**40))]
    )


def test_preparation_job_reports_all_schema_mismatches(spark, tmp_path, output):
    from_items(spark, [{"row_id": 1, "party": "a", "score": "high"}]).write.parquet(
        str(tmp_path / "wrong")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="name should be string but is missing; score should be bigint",
    ):
        score_preparation.run(spark, str(tmp_path / "wrong"), output)


def test_report_job_writes_auxiliary_tables(spark, awkward_dir, output):
    score_report.run(spark, table_path(awkward_dir, "party_scores"), output)
    assert_matches_sql(
        StoredTable(spark, output, "top_rows").read(),
        scores_sql.TOP_FIVE_SCORES,
        awkward_dir,
    )
    assert_matches_sql(
        StoredTable(spark, output, "parties").read(),
        scores_sql.DISTINCT_PARTIES,
        awkward_dir,
    )
    num_rows, num_sampled = StoredTable(spark, output, "totals").read().first()
    assert num_rows == len(read_rows(awkward_dir, "party_scores"))
    assert 0 < num_sampled < num_rows / 4


def test_loads_cover_every_row_once_and_in_order(spark, awkward_dir):
    df = load_table(spark, awkward_dir, "party_scores")
    loads = [
        sorted(row.received_at for row in load.collect())
        for load in split_into_loads(df, "received_at", 4)
    ]
    assert [timestamp for load in loads for timestamp in load] == sorted(
        row.received_at for row in df.collect()
    )
    assert sum(map(bool, loads)) > 2


def test_latest_scores_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, output
):
    first, second, third = split_into_loads(
        load_table(spark, awkward_dir, "party_scores"), "received_at"
    )
    for load in (third, first, third, second):
        latest_scores.apply_load(load, output)
    assert_matches_sql(
        latest_scores.read_latest(spark, output), scores_sql.LATEST_SCORES, awkward_dir
    )
    null_key_sql = "SELECT DISTINCT party, name, score, scored_at, row_id FROM party_scores WHERE party || name IS NULL"
    assert_matches_sql(
        StoredTable(spark, output, "set_aside").read(), null_key_sql, awkward_dir
    )


def test_late_arriving_row_does_not_overwrite_newer_score(spark, tmp_path, output):
    newer = (1, "a", "x", None, datetime(2025, 3, 5))
    older = (2, "a", "x", 99, datetime(2025, 3, 4))
    for row in (newer, older, (3, "a", "x", 50, None)):
        latest = latest_scores.run(
            spark, write_table(tmp_path, "party_scores", [row]), output
        )
    assert_same_rows(latest, [("a", "x", None, datetime(2025, 3, 5), 1)])
