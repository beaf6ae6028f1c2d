"""Streaming jobs match the batch results even after a failure in the middle of a micro-batch."""

from functools import partial

import pytest

from partyframe.plans import scores_sql, streams_sql
from partyframe.plans.shared import WARM_START_WEIGHTS, explode_vector
from partyframe.sources.tables import SCHEMAS, load_table
from partyframe.storage.tables import StoredTable
from partyframe.streaming import counters, rounds, samples, scores
from partyframe.streaming.replay import replay_in_order, replay_table, watch_folder
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def replay_with_stop(spark, awkward_dir, stop_at_commit):
    """Replay a table in four micro-batches, failing once before the second batch commits ``failing_table``."""

    def replay(source_table, order_col, start_query, failing_table):
        batch_ids = iter(range(4))

        def start_with_failure(stream):
            if next(batch_ids) == 1:
                with stop_at_commit(failing_table, 1):
                    start_query(stream).awaitTermination()
            return start_query(stream)

        replay_in_order(
            load_table(spark, awkward_dir, source_table),
            order_col,
            start_with_failure,
            batches=4,
        )

    return replay


def test_prepared_rows_are_appended_once_across_restarts(spark, awkward_dir, output):
    def start_twice(stream):
        scores.start_preparation(stream, output).awaitTermination()
        return scores.start_preparation(stream, output)

    replay_in_order(
        load_table(spark, awkward_dir, "party_scores"), "row_id", start_twice
    )
    assert_matches_sql(
        scores.read_prepared(spark, output), scores_sql.PREPARED_SCORES, awkward_dir
    )


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path, output):
    load_table(spark, awkward_dir, "party_scores").repartition(7).write.parquet(
        str(tmp_path / "party_scores.parquet")
    )
    query = scores.start_preparation(
        replay_table(spark, str(tmp_path), "party_scores"), output
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    assert str(tmp_path) in query.lastProgress.sources[0].description
    assert_matches_sql(
        scores.read_prepared(spark, output), scores_sql.PREPARED_SCORES, awkward_dir
    )


def test_party_statistics_recover_from_failure_between_commits(
    spark, awkward_dir, output, stop_at_commit
):
    stream = replay_table(spark, awkward_dir, "party_scores", batches=4)
    with stop_at_commit("statistics", 1):
        scores.start_party_statistics(stream, output).awaitTermination()
    scores.start_party_statistics(stream, output).awaitTermination()
    assert StoredTable(spark, output, "statistics").versions() == [0, 1, 2, 3]
    statistics_df = scores.read_party_statistics(spark, output)
    assert_matches_sql(
        statistics_df, streams_sql.DEDUPLICATED_PARTY_STATISTICS, awkward_dir
    )


def test_pass_rates_recover_from_failure_between_upsert_and_checkpoint(
    spark, awkward_dir, output, monkeypatch
):
    stream = replay_table(spark, awkward_dir, "party_scores", batches=4)
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, rows, keys, version):
        original_upsert(table, rows, keys, version)
        assert version != 1, "stopped for the test"

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        scores.start_pass_rates(stream, output).awaitTermination()
    scores.start_pass_rates(stream, output).awaitTermination()
    assert_matches_sql(
        scores.read_pass_rates(spark, output), streams_sql.DAILY_PASS_RATES, awkward_dir
    )


def test_gradients_recover_from_failure(spark, awkward_dir, output, replay_with_stop):
    start_query = partial(
        samples.start_gradients, weights=WARM_START_WEIGHTS, output=output
    )
    replay_with_stop("party_samples", "sample_id", start_query, "rows")
    gradients_df = explode_vector(samples.read_gradients(spark, output), "gradient")
    assert_matches_sql(gradients_df, streams_sql.PARTY_GRADIENTS, awkward_dir)


def test_counters_recover_from_failure_between_commits(
    spark, awkward_dir, output, replay_with_stop
):
    load_counters = partial(load_table, spark, awkward_dir, "counters")
    start_query = partial(
        counters.start_counters, read_counters=load_counters, output=output
    )
    replay_with_stop("counter_calls", "received_at", start_query, "state")
    assert_matches_sql(
        counters.read_responses(spark, output),
        streams_sql.ARRIVAL_ORDER_RESULTS,
        awkward_dir,
    )


@pytest.mark.parametrize("table", ["finished", "models"])
def test_rounds_are_closed_and_applied_exactly_once(
    spark, awkward_dir, output, replay_with_stop, table
):
    load_runs = partial(load_table, spark, awkward_dir, "training_runs")
    replay_with_stop(
        "gradient_updates",
        "update_id",
        lambda df: rounds.start_models(df, load_runs, output),
        table,
    )
    finished_df = rounds.read_finished_rounds(spark, output).drop(
        "total_samples", "fingerprint"
    )
    assert_matches_sql(
        explode_vector(finished_df, "gradient"), streams_sql.CLOSED_ROUNDS, awkward_dir
    )
    models_df = rounds.read_models(load_runs(), output).select(
        "run_id", "weights", "rounds_applied"
    )
    assert_matches_sql(
        explode_vector(models_df, "weights", "weight"),
        streams_sql.CURRENT_MODELS,
        awkward_dir,
    )


def test_streaming_coordinator_defers_round_until_previous_round_finishes(
    spark, tmp_path, output
):
    runs_df = spark.createDataFrame(
        [(1, None, 1, 3, 0.5, [10.0], ["a", "b"])], SCHEMAS["training_runs"]
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = watch_folder(spark, str(input_dir), SCHEMAS["gradient_updates"])
    query = rounds.start_models(
        stream, lambda: runs_df, output, interval="100 milliseconds"
    )

    def process_updates(*updates):
        rows = [
            (update_id, 1, round_no, party, [grad], 1, None, None)
            for update_id, round_no, party, grad in updates
        ]
        spark.createDataFrame(rows, SCHEMAS["gradient_updates"]).coalesce(
            1
        ).write.parquet(str(input_dir), mode="append")
        query.processAllAvailable()
        return rounds.read_models(runs_df, output).select("weights", "rounds_applied")

    try:
        assert_same_rows(
            process_updates((1, 1, "a", 1.0), (2, 2, "a", 4.0), (3, 2, "b", 4.0)),
            [([10.0], 0)],
        )
        assert_same_rows(
            process_updates((4, 1, "a", 99.0), (5, 1, "b", 3.0), (6, 2, "b", 99.0)),
            [([7.0], 2)],
        )
    finally:
        query.stop()
