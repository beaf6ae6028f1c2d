"""Tests that a batch reads only the state still needed for its own keys."""

from datetime import datetime
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

from partyframe.jobs import counter_state
from partyframe.sources.tables import SCHEMAS
from partyframe.storage import keyed_state
from partyframe.storage.keyed_state import KeyedState
from partyframe.streaming import counters, rounds
from tests.support import assert_same_rows


def test_state_matches_reference_dict_as_bucket_count_doubles(
    spark, output, monkeypatch, stop_at_commit
):
    monkeypatch.setattr(keyed_state, "BUCKET_ROWS", 4)
    rng, expected, schema = Random(0), {}, "key bigint, value int"
    for version, size in enumerate([3, 30, 0, 2]):
        keys = [None, *rng.sample(range(40), size)][:size]
        updates = {key: [(key, version)] * rng.randrange(3) for key in keys}
        updates_df = spark.createDataFrame(
            [row for key_rows in updates.values() for row in key_rows], schema
        )
        state = KeyedState(spark, output, schema, ["key"])
        batch = spark.createDataFrame(list(zip(keys)), "key int")
        if version == 1:
            with stop_at_commit("output", version):
                state.open(batch, version).replace(updates_df)
        state.open(batch, version).replace(updates_df)
        reopened_state = state.open(batch, version)
        assert_same_rows(
            reopened_state.rows, [row for key in keys for row in expected.get(key, [])]
        )
        reopened_state.replace(updates_df.limit(0))
        expected |= updates
    assert_same_rows(
        state.read(), [row for key_rows in expected.values() for row in key_rows]
    )


def test_bytes_read_for_sparse_keys_stay_bounded_as_state_grows_tenfold(
    spark, tmp_path, monkeypatch
):
    def build_calls(ids_df, seq):
        literal_cols = (
            f"{seq}L AS seq",
            "'increment' AS method",
            "timestamp_ntz '2025-03-03' AS received_at",
        )
        return ids_df.selectExpr(
            "id AS call_id", "id AS counter_id", "id AS delta", *literal_cols
        )

    def scan_spy(*args):
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    original_scan = KeyedState._scan
    scanned_files = set()
    bytes_read = []
    monkeypatch.setattr(KeyedState, "_scan", scan_spy)
    monkeypatch.setattr(keyed_state, "BUCKET_ROWS", 500)
    empty_counters_df = spark.createDataFrame([], SCHEMAS["counters"])
    fail_on_read_df = spark.range(1).selectExpr(
        "bigint(raise_error('read')) AS counter_id", "id AS initial_value"
    )
    for size in (4000, 40_000):
        output, sparse_ids_df = str(tmp_path / str(size)), spark.range(
            1, size, size // 3 + 1
        )
        counters.process_call_batch(
            build_calls(spark.range(size), 1), empty_counters_df, output, 0
        )
        scanned_files.clear()
        counters.process_call_batch(
            build_calls(sparse_ids_df, 2), fail_on_read_df, output, 1
        )
        bytes_read.append(
            sum(
                Path(unquote(urlparse(uri).path)).stat().st_size
                for uri in scanned_files
            )
        )
        responses = (
            counters.read_responses(spark, output)
            .filter("seq = 2")
            .select("counter_id", "counter_value")
        )
        assert_same_rows(
            responses, [(row.id, 2 * row.id) for row in sparse_ids_df.collect()]
        )
    assert 0 < bytes_read[1] <= 1.5 * bytes_read[0]


def test_coordinator_retains_only_open_and_unapplied_rounds(spark, output):
    run_rows = [
        (1, None, 1, 3, 0.5, [10.0], ["a", "b"]),
        (2, None, 1, 3, 1.0, [0.0], ["a"]),
    ]
    runs = spark.createDataFrame(run_rows, SCHEMAS["training_runs"])
    batches = []

    def process_batch(*updates):
        now = datetime(2025, 3, 3)
        rows = [
            (100 * len(batches) + i, *update, [2.0], 1, now, now)
            for i, update in enumerate(updates)
        ]
        batches.append(
            spark.createDataFrame(rows, SCHEMAS["gradient_updates"]).coalesce(1)
        )
        rounds.close_rounds(batches[-1], runs, output, len(batches), with_models=True)
        waiting, closed = (
            rounds.state(spark, output, name).read().collect()
            for name in ("waiting", "closed")
        )
        return sorted(row[1:4] for row in waiting), sorted(
            (*row[:2], row.is_mark) for row in closed
        )

    first_batch = [
        (1, 1, "a"),
        *((1, round_no, party) for round_no in (2, 4) for party in "ab"),
        (2, 0, "a"),
        (2, 1, "a"),
    ]
    other_closed = [(1, 4, False), (2, 0, False), (2, 1, True)]
    assert process_batch(*first_batch) == (
        [(1, 1, "a")],
        [(1, 2, False), *other_closed],
    )
    assert process_batch((1, 1, "b"), (1, 3, "b"), *first_batch) == (
        [(1, 3, "b")],
        [(1, 2, True), *other_closed],
    )
    finished = rounds.read_finished_rounds(spark, output).select("run_id", "round_no")
    assert_same_rows(finished, [(1, 1), (1, 2), (1, 4), (2, 0), (2, 1)])
    assert_same_rows(
        rounds.read_models(runs, output).select("weights", "rounds_applied"),
        [([8.0], 2), ([-2.0], 1)],
    )


def test_appends_support_key_lookup_with_bounded_write_amplification(
    spark, output, monkeypatch, stop_at_commit
):
    monkeypatch.setattr(keyed_state, "BUCKET_ROWS", 200)
    state = KeyedState(spark, output, "id bigint", ["id"])
    for version in range(12):
        df = spark.range(50 * version, 50 * version + 50)
        if version == 3:
            with stop_at_commit("output", version):
                state.add(df, version)
        state.add(df, version)
        state.add(df, version)
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(output).count()
        <= 4 * 600
    )

    keys = spark.createDataFrame([(0,), (420,), (599,), (600,)], "id bigint")
    assert_same_rows(state.open(keys, 9).rows, [(0,), (420,)])
    state.open(keys, 12).replace(keys.filter("id > 500"))
    assert_same_rows(state.read(), zip(set(range(601)) - {0, 420}))


def test_load_looks_up_only_potential_retries(spark, output, monkeypatch):
    def run_load(seqs, load_no):
        received_at_expr = f"timestamp_ntz '2025-03-0{load_no + 1}' AS received_at"
        literal_cols = (
            "7L AS counter_id",
            "'increment' AS method",
            "1L AS delta",
            received_at_expr,
        )
        files.clear()
        calls = seqs.selectExpr(
            f"id + 10000 * {load_no} AS call_id", "id AS seq", *literal_cols
        )
        counter_state.apply_load(
            calls, spark.createDataFrame([], SCHEMAS["counters"]), output, load_no
        )
        return (
            sum("/calls/" in uri for uri in files),
            counter_state.read_values(spark, output).first().counter_value,
        )

    def scan_spy(*args):
        df = original_scan(*args)
        files.update(df.inputFiles())
        return df

    original_scan, files = KeyedState._scan, set()
    monkeypatch.setattr(KeyedState, "_scan", scan_spy)
    monkeypatch.setattr(keyed_state, "BUCKET_ROWS", 100)
    assert run_load(spark.range(1000).filter("id != 5"), 0) == (0, 999)
    assert run_load(spark.range(1000, 1100), 1) == (0, 1099)
    files_read, counter_value = run_load(
        spark.createDataFrame([(5,), (6,), (1100,)], "id bigint"), 2
    )
    assert 1 <= files_read <= 4 and counter_value == 1101
