"""Tests that every query expressible in SQL matches DuckDB, on both ordinary and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from partyframe.plans import (
    calls,
    calls_sql,
    datasets,
    datasets_sql,
    files,
    files_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    updates,
    updates_sql,
    user_functions,
    user_functions_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    scores.score_row_count: scores_sql.ROW_COUNT,
    scores.doubled_scores: scores_sql.DOUBLED_SCORES,
    scores.scores_with_features: scores_sql.FEATURES_WITH_NUMERIC_FLAG,
    scores.scores_with_boolean_features: scores_sql.FEATURES_WITH_BOOLEAN_FLAG,
    scores.high_scores: scores_sql.HIGH_SCORES,
    scores.score_preparation_job: scores_sql.PREPARED_SCORES,
    scores.score_report_job: scores_sql.PARTY_REPORT,
    scores.prepared_score_summary: scores_sql.PREPARED_SUMMARY,
    scores.materialize_prepared_scores: scores_sql.PREPARED_PARTY_VS_OVERALL,
    scores.catalog_table_scan: scores_sql.PUBLISHED_SCORES,
    scores.join_scores_to_parties: scores_sql.REGISTERED_SCORES,
    scores.name_score_totals: scores_sql.NAME_TOTALS,
    scores.distinct_parties: scores_sql.DISTINCT_PARTIES,
    scores.sort_scores: scores_sql.SORTED_SCORES,
    scores.top_five_scores: scores_sql.TOP_FIVE_SCORES,
    scores.top_scores_per_party: scores_sql.TOP_SCORES_PER_PARTY,
    scores.first_prepared_rows: scores_sql.FIRST_PREPARED_ROWS,
    scores.sector_score_statistics: scores_sql.SECTOR_STATISTICS,
    scores.cross_party_name_overlap: scores_sql.NAME_OVERLAP,
    scores.latest_score_upsert: scores_sql.LATEST_SCORES,
    files.read_paths_by_pattern: files_sql.SELECTED_FILES,
    files.read_binary_files: files_sql.FILE_DIGESTS,
    datasets.range_rows: datasets_sql.SAMPLE_RANGE,
    datasets.range_tensors: datasets_sql.SCORE_TENSORS,
    datasets.shard_samples_by_party: datasets_sql.PARTY_STORE_CONTENTS,
    datasets.nested_record_store: datasets_sql.RECORD_LEAVES,
    user_functions.user_row_map: user_functions_sql.EXACT_SUMS,
    user_functions.user_row_filter: scores_sql.HIGH_SCORES,
    user_functions.user_batch_map_arrays: scores_sql.FEATURES_WITH_NUMERIC_FLAG,
    user_functions.user_batch_map_frames: scores_sql.FEATURES_WITH_BOOLEAN_FLAG,
    user_functions.user_batch_map_columnar: scores_sql.DOUBLED_SCORES,
    user_functions.user_map_shared_models: user_functions_sql.PREDICTIONS_BY_WIDTH,
    user_functions.generator_rows: user_functions_sql.GENERATED_RECORDS,
    user_functions.user_fold_by_counter: user_functions_sql.FLOORED_BALANCES,
    user_functions.user_round_reducer: user_functions_sql.ROUND_MEDIANS,
    calls.task_batch_job: calls_sql.ARITHMETIC_RESULTS,
    calls.shared_array_job: calls_sql.ARRAY_RESULTS,
    calls.format_worker_labels: calls_sql.WORK_RECEIPTS,
    calls.counter_replay_job: calls_sql.VALUES_AFTER_CALLS,
    calls.counter_final_values: calls_sql.FINAL_COUNTER_VALUES,
    calls.counter_state_upsert: calls_sql.COUNTER_STATES,
    updates.coordinator_rounds_job: updates_sql.COMPLETE_ROUNDS,
    updates.gradient_vector_measures: updates_sql.GRADIENT_METRICS,
    updates.party_round_shares: updates_sql.PARTY_SHARES,
    updates.weighted_gradient_mean: updates_sql.WEIGHTED_MEANS,
    updates.plain_gradient_mean: updates_sql.PLAIN_MEANS,
    updates.clipped_gradient_mean: updates_sql.CLIPPED_MEANS,
    updates.gradient_majority_vote: updates_sql.MAJORITY_VOTES,
    updates.aggregation_strategy_gap: updates_sql.STRATEGY_GAPS,
    updates.party_gradient_divergence: updates_sql.UPDATE_DIVERGENCES,
    updates.gradient_step: updates_sql.FIRST_STEPS,
    updates.model_history_replay: updates_sql.TRAINING_CURVES,
    updates.round_completeness_audit: updates_sql.ROUND_AUDIT,
    updates.rejected_update_counts: updates_sql.REJECTED_UPDATE_COUNTS,
    training.party_shapes: training_sql.PARTY_SHAPES,
    training.federated_feature_statistics: training_sql.FEATURE_STATISTICS,
    training.local_gradients: training_sql.INITIAL_GRADIENTS,
    training.federated_whole_party_job: training_sql.CLIPPED_MEDIAN_ROUNDS,
    training.federated_round_report: training_sql.ROUND_CONTRIBUTIONS,
    training.federated_convergence_job: training_sql.CONVERGED_MODELS,
    training.federated_train_specs: training_sql.TRAINED_SPECS,
    training.federated_train_rosters: training_sql.TRAINED_RUNS,
    training.federated_train_plain_mean: training_sql.PLAIN_MEAN_MODEL,
    training.federated_train_median: training_sql.MEDIAN_MODEL,
    training.federated_median_convergence: training_sql.CONVERGED_MEDIAN_MODELS,
    training.federated_train_local_steps: training_sql.LOCAL_STEPS_MODEL,
    training.federated_train_wide: training_sql.EMBEDDING_MODEL,
    streams.stream_score_preparation: scores_sql.PREPARED_SCORES,
    streams.stream_party_score_stats: streams_sql.DEDUPLICATED_PARTY_STATISTICS,
    streams.stream_daily_pass_rates: streams_sql.DAILY_PASS_RATES,
    streams.stream_counter_values: streams_sql.ARRIVAL_ORDER_RESULTS,
    streams.stream_round_aggregate: streams_sql.CLOSED_ROUNDS,
    streams.stream_awaited_parties: streams_sql.PENDING_PARTIES,
    streams.stream_model_updates: streams_sql.CURRENT_MODELS,
    streams.stream_local_gradients: streams_sql.PARTY_GRADIENTS,
    streams.stream_sample_predictions: streams_sql.SAMPLE_PREDICTIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each is a series of small jobs that leaves most cores idle."""

    def compare(query, tables):
        folder = {"ordinary": data_dir, "awkward": awkward_dir}[tables]
        assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (params["query"], params["tables"]): pool.submit(compare, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
