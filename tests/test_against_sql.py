"""Compare every query that has an exact result with its reference SQL run in DuckDB."""

import pytest

from sparkrisk.plans import (
    day_files,
    day_files_sql,
    demand,
    demand_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    messages,
    messages_sql,
    quality,
    quality_sql,
    service,
    service_sql,
    training,
    training_sql,
    transactions,
    transactions_sql,
)
from sparkrisk.scratch import store
from tests.compare import assert_same_rows, assert_scalable, query_duckdb, format_schema
from tests.result_types import RESULT_TYPES

REFERENCE_QUERIES = {
    day_files.read_day_files: day_files_sql.TYPED_LINES,
    day_files.clean_new_day_files: day_files_sql.NEW_FILE_REPORT,
    day_files.day_file_rejects: day_files_sql.REJECTED_LINES,
    day_files.merge_day_files: day_files_sql.MERGED_TRANSACTIONS,
    day_files.stream_day_files: day_files_sql.CLEANED_FILE_SUMMARY,
    transactions.cleaning_funnel: transactions_sql.DAILY_RETAINED_COUNTS,
    transactions.dedup_transactions: transactions_sql.LATEST_COMPLETE_ROWS,
    transactions.repair_transactions: transactions_sql.REPAIRED_ROWS,
    transactions.overwrite_one_day: transactions_sql.TABLE_WITH_LAST_DAY_CLEANED,
    transactions.terminal_risk: transactions_sql.TERMINAL_RISK,
    transactions.attach_terminal_risk: transactions_sql.ROWS_WITH_TERMINAL_RISK,
    transactions.terminal_risk_before_day: transactions_sql.ROWS_WITH_PRIOR_RISK,
    training.prepare_training_rows: training_sql.NARROW_TRAINING_ROWS,
    training.cap_training_rows: training_sql.FIRST_ROWS,
    training.class_balance: training_sql.CLASS_BALANCE,
    training.oversample_fraud: training_sql.OVERSAMPLED_ROWS,
    training.scale_features: training_sql.SCALED_FEATURES,
    training.training_set_from_day_files: training_sql.TRAINING_SET,
    evaluation.score_transactions: evaluation_sql.SCORED_TRANSACTIONS,
    evaluation.roll_back_model: evaluation_sql.REVERSED_DECISIONS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AREAS,
    evaluation.threshold_within_reject_limit: evaluation_sql.BEST_THRESHOLDS,
    evaluation.recall_by_scenario: evaluation_sql.RECALL_PER_SCENARIO,
    evaluation.daily_reject_rate: evaluation_sql.DAILY_REJECT_RATES,
    experiments.run_overview: experiments_sql.RUN_OVERVIEW,
    experiments.metric_history: experiments_sql.METRIC_HISTORY,
    experiments.best_run: experiments_sql.BEST_RUNS,
    experiments.t_test_against_best: experiments_sql.T_TESTS_AGAINST_BEST,
    experiments.promotion_decisions: experiments_sql.PROMOTION_DECISIONS,
    features.export_feature_source: features_sql.ORDER_LINES,
    features.customer_order_lookup: features_sql.REQUESTED_CUSTOMERS_ORDERS,
    features.historical_features: features_sql.HISTORICAL_FEATURES,
    features.features_from_two_views: features_sql.FEATURES_OF_BOTH_VIEWS,
    features.feature_coverage: features_sql.FEATURE_COVERAGE,
    features.latest_features: features_sql.UNEXPIRED_FEATURES,
    features.serve_feature_service: features_sql.SERVED_FEATURES,
    features.serve_from_online_table: features_sql.ONLINE_FEATURES,
    features.materialize_online_features: features_sql.ONLINE_TABLE,
    features.stream_online_features: features_sql.LATEST_FEATURES,
    quality.load_hourly_files: quality_sql.HOURLY_READINGS,
    quality.batch_time_slices: quality_sql.NUMBERED_BATCH_READINGS,
    quality.regression_quality: quality_sql.PERIOD_QUALITY,
    quality.station_batch_quality: quality_sql.STATION_QUALITY,
    quality.error_over_time: quality_sql.HOURLY_ERRORS,
    quality.error_histogram: quality_sql.ERROR_HISTOGRAM,
    quality.error_normality: quality_sql.ERROR_PERCENTILES,
    quality.error_groups: quality_sql.ERROR_GROUPS,
    quality.error_bias_table: quality_sql.ERROR_BIAS,
    quality.predicted_vs_actual: quality_sql.SCATTER_GRID,
    quality.stream_batch_quality: quality_sql.BATCH_QUALITY,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.drift_ks: drift_sql.KS_TESTS,
    drift.drift_anderson: drift_sql.ANDERSON_TESTS,
    drift.drift_wasserstein: drift_sql.WASSERSTEIN_DISTANCES,
    drift.drift_chi_square: drift_sql.CHI_SQUARE_TESTS,
    drift.drift_jensen_shannon: drift_sql.JENSEN_SHANNON_DISTANCES,
    drift.drift_histograms: drift_sql.SHARED_HISTOGRAMS,
    drift.drift_share_by_station: drift_sql.STATION_DRIFT,
    drift.training_serving_skew: drift_sql.TRAINING_SERVING_SKEW,
    demand.monitor_logged_forecasts: demand_sql.MONITORED_FORECASTS,
    service.request_outcomes: service_sql.OUTCOMES_PER_MINUTE,
    service.zero_answers: service_sql.ZERO_PREDICTION_COUNTS,
    service.count_since_reset: service_sql.ALERT_COUNTERS,
    service.alert_episodes: service_sql.ALERT_EPISODES,
    service.alerts_by_rule: service_sql.FIRED_RULES,
    service.stream_service_counters: service_sql.FINAL_COUNTERS,
    messages.stream_parse_messages: messages_sql.PARSED_MESSAGES,
    messages.stream_rejected_messages: messages_sql.REJECTED_MESSAGES,
    messages.stream_clean_across_polls: messages_sql.DEDUPLICATED_MESSAGES,
    messages.stream_score_transactions: messages_sql.POLL_PREDICTIONS,
    messages.stream_score_stored_risk: messages_sql.STORED_RISK_PREDICTIONS,
    messages.stream_running_terminal_risk: messages_sql.STREAM_TERMINAL_RISK,
}

# One representative query for each usage pattern of the sliced scan and the salted join.
SIZE_DEPENDENT = [
    transactions.attach_terminal_risk,
    transactions.terminal_risk_before_day,
    evaluation.roc_auc,
    evaluation.threshold_within_reject_limit,
    experiments.metric_history,
    experiments.t_test_against_best,
    experiments.promotion_decisions,
    features.customer_order_lookup,
    features.features_from_two_views,
    features.serve_feature_service,
    quality.batch_time_slices,
    quality.error_normality,
    quality.error_groups,
    quality.stream_batch_quality,
    drift.drift_wasserstein,
    drift.drift_share_by_station,
    demand.monitor_logged_forecasts,
    service.count_since_reset,
    messages.stream_score_transactions,
    messages.stream_score_stored_risk,
]


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, plans, query):
    result_df = query(spark, data_dir)
    assert format_schema(result_df) == RESULT_TYPES[query.__name__]
    assert_same_rows(result_df, query_duckdb(data_dir, REFERENCE_QUERIES[query]))
    assert_scalable(plans)


def test_detects_cross_join_upstream_of_materialized_result(spark, plans):
    store(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        assert_scalable(plans)


@pytest.mark.parametrize(
    "query",
    [query for query in REFERENCE_QUERIES if query is not training.oversample_fraud],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_empty_input(spark, empty, query):
    assert_same_rows(query(spark, empty), query_duckdb(empty, REFERENCE_QUERIES[query]))


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_large_data_code_paths(
    spark, odd, as_if_huge, query
):
    assert_same_rows(query(spark, odd), query_duckdb(odd, REFERENCE_QUERIES[query]))
