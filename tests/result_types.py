"""Expected output schema of each query with an exact result. Downstream consumers rely on these columns and types."""

RESULT_TYPES = {
    "read_day_files": (
        "file_name string, transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, "
        "tx_amount double, tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "clean_new_day_files": "file_name string, status string, rows_before bigint, rows_after bigint",
    "day_file_rejects": (
        "line_id bigint, file_name string, line_text string, bad_fields int, first_bad_field string, reason string"
    ),
    "merge_day_files": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint, file_name string"
    ),
    "stream_day_files": "file_name string, n_rows bigint, min_transaction_id bigint, max_transaction_id bigint",
    "cleaning_funnel": "tx_date date, n_rows bigint, n_complete bigint, n_kept bigint, kept_share double",
    "dedup_transactions": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint, copies bigint"
    ),
    "repair_transactions": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "overwrite_one_day": (
        "tx_date date, transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, "
        "tx_amount double, tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "terminal_risk": "terminal_id bigint, cnt_transactions bigint, cnt_frauds bigint, percent_fraud_on_terminal float",
    "attach_terminal_risk": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint, "
        "cnt_transactions bigint, cnt_frauds bigint, percent_fraud_on_terminal float"
    ),
    "terminal_risk_before_day": (
        "transaction_id bigint, tx_datetime timestamp, terminal_id bigint, tx_fraud bigint, "
        "prior_transactions bigint, prior_frauds bigint, prior_percent float"
    ),
    "prepare_training_rows": (
        "transaction_id bigint, tx_datetime string, hour_tx_datetime int, customer_id bigint, terminal_id bigint, "
        "tx_amount float, tx_fraud int"
    ),
    "cap_training_rows": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "class_balance": "n_good bigint, n_fraud bigint, n_other bigint, fraud_share double, factor bigint",
    "oversample_fraud": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "scale_features": (
        "transaction_id bigint, tx_fraud bigint, scaled_terminal double, scaled_hour double, scaled_amount double, "
        "scaled_percent double"
    ),
    "training_set_from_day_files": (
        "file_name string, transaction_id bigint, copy_no int, tx_fraud int, scaled_terminal double, "
        "scaled_hour double, scaled_amount double, scaled_percent double"
    ),
    "score_transactions": (
        "transaction_id bigint, tx_datetime timestamp, terminal_id bigint, tx_amount double, "
        "percent_fraud_on_terminal float, probability double, prediction int"
    ),
    "roll_back_model": (
        "transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, tx_amount double, "
        "from_model_id bigint, to_model_id bigint, decision string, probability double"
    ),
    "confusion_metrics": (
        "model_id bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, fraud_precision double, "
        "fraud_recall double, f1 double, false_reject_rate double"
    ),
    "roc_auc": "model_id bigint, n_fraud bigint, n_good bigint, auc double",
    "threshold_within_reject_limit": (
        "model_id bigint, threshold double, tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
    ),
    "recall_by_scenario": (
        "model_id bigint, tx_fraud_scenario bigint, n_fraud bigint, n_caught bigint, fraud_recall double"
    ),
    "daily_reject_rate": (
        "tx_date date, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, false_reject_rate double, "
        "over_limit boolean"
    ),
    "run_overview": (
        "run_id bigint, experiment_id bigint, run_status string, reg_param string, elastic_net string, "
        "train_accuracy double, train_roc_auc double, n_metrics bigint"
    ),
    "metric_history": (
        "run_id bigint, metric_key string, position bigint, metric_value double, metric_step bigint, "
        "logged_at timestamp"
    ),
    "best_run": "experiment_id bigint, n_runs bigint, run_id bigint, n_scores bigint, auc_mean double, auc_std double",
    "t_test_against_best": (
        "run_id bigint, experiment_id bigint, best_run_id bigint, dof bigint, t_statistic double, p_value double, "
        "significant boolean"
    ),
    "promotion_decisions": (
        "run_id bigint, experiment_id bigint, auc_mean double, best_run_id bigint, p_value double, "
        "significant boolean, promoted boolean"
    ),
    "export_feature_source": (
        "order_item_id bigint, customer_id bigint, order_item_work_dt timestamp, order_item_create_dt timestamp, "
        "order_qty_cnt bigint, order_cost_with_tax_amt float, item_name string"
    ),
    "customer_order_lookup": (
        "order_item_id bigint, customer_id bigint, order_item_work_dt timestamp, order_item_create_dt timestamp, "
        "order_qty_cnt bigint, order_cost_with_tax_amt float, item_name string"
    ),
    "historical_features": (
        "lookup_id bigint, customer_id bigint, event_timestamp timestamp, tax_value float, order_qty_cnt bigint, "
        "order_cost_with_tax_amt float, order_cost_without_tax_amt double"
    ),
    "features_from_two_views": (
        "lookup_id bigint, daily_ts timestamp, daily_qty bigint, daily_cost float, hourly_ts timestamp, "
        "hourly_qty bigint, hourly_cost float"
    ),
    "feature_coverage": (
        "view_name string, request_date date, n_lookups bigint, n_fresh bigint, n_expired bigint, n_unknown bigint"
    ),
    "latest_features": (
        "view_name string, customer_id bigint, order_item_id bigint, order_item_work_dt timestamp, "
        "order_qty_cnt bigint, order_cost_with_tax_amt float"
    ),
    "serve_feature_service": (
        "lookup_id bigint, customer_id bigint, tax_value float, order_qty_cnt bigint, "
        "order_cost_without_tax_amt double"
    ),
    "serve_from_online_table": (
        "served_at timestamp, lookup_id bigint, order_qty_cnt bigint, order_cost_without_tax_amt double, "
        "hourly_qty bigint, hourly_cost float"
    ),
    "materialize_online_features": (
        "customer_id bigint, order_item_create_dt timestamp, order_item_id bigint, order_item_work_dt timestamp, "
        "order_qty_cnt bigint, order_cost_with_tax_amt float"
    ),
    "stream_online_features": (
        "customer_id bigint, order_item_id bigint, order_item_work_dt timestamp, order_qty_cnt bigint, "
        "order_cost_with_tax_amt float"
    ),
    "load_hourly_files": (
        "reading_id bigint, station_id bigint, dteday date, hr int, season int, mnth int, weekday int, holiday int, "
        "workingday int, weathersit int, temp double, atemp double, hum double, windspeed double, cnt bigint, "
        "forecast double, hour_ts timestamp"
    ),
    "batch_time_slices": (
        "batch_id bigint, reading_id bigint, position bigint, hour_ts timestamp, station_id bigint, cnt bigint, "
        "forecast double"
    ),
    "regression_quality": (
        "period string, n_rows bigint, me double, mae double, mape double, rmse double, r2 double, "
        "max_abs_error double, error_std double, abs_error_std double, ape_std double"
    ),
    "station_batch_quality": (
        "batch_id bigint, station_id bigint, n_rows bigint, me double, mae double, rmse double, "
        "reference_rows bigint, reference_me double, reference_mae double"
    ),
    "error_over_time": (
        "period string, hour_ts timestamp, n_rows bigint, mean_actual double, mean_forecast double, "
        "mean_error double, error_std double, mape double"
    ),
    "error_histogram": "period string, bin int, bin_start double, n_rows bigint, share double",
    "error_normality": "period string, pct int, error_quantile double, normal_quantile double",
    "error_groups": (
        "period string, error_group string, n_rows bigint, mean_error double, error_std double, min_error double, "
        "max_error double"
    ),
    "error_bias_table": "period string, feature string, under_value double, majority_value double, over_value double",
    "predicted_vs_actual": (
        "period string, actual_bin int, forecast_bin int, n_rows bigint, mean_actual double, mean_forecast double"
    ),
    "stream_batch_quality": "batch_id bigint, n_rows bigint, me double, mae double, rmse double, max_abs_error double",
    "drift_report": (
        "column_name string, test_name string, score double, drifted boolean, drift_share double, "
        "dataset_drift boolean"
    ),
    "drift_ks": (
        "column_name string, n_reference bigint, n_current bigint, statistic double, p_value double, drifted boolean"
    ),
    "drift_anderson": (
        "column_name string, n_reference bigint, n_current bigint, statistic double, p_value double, drifted boolean, "
        "drifted_strict boolean"
    ),
    "drift_wasserstein": (
        "column_name string, n_reference bigint, n_current bigint, distance double, normed_distance double, "
        "drifted boolean"
    ),
    "drift_chi_square": (
        "column_name string, n_reference bigint, n_current bigint, statistic double, dof int, p_value double, "
        "drifted boolean"
    ),
    "drift_jensen_shannon": (
        "column_name string, n_reference bigint, n_current bigint, distance double, drifted boolean"
    ),
    "drift_histograms": (
        "column_name string, bin int, n_reference bigint, n_current bigint, reference_share double, "
        "current_share double"
    ),
    "drift_share_by_station": (
        "batch_id bigint, station_id bigint, n_tested int, drifted_columns string, drift_share double, "
        "dataset_drift boolean"
    ),
    "training_serving_skew": (
        "feature string, n_training bigint, n_serving bigint, mean_training double, mean_serving double, "
        "ks_statistic double"
    ),
    "monitor_logged_forecasts": "batch_id bigint, me double, mae double, drift_share double, strict_share double",
    "request_outcomes": (
        "pod string, interval_start timestamp, n_requests bigint, n_answered bigint, n_not_json bigint, "
        "n_bad_field bigint, error_share double"
    ),
    "zero_answers": "pod string, interval_start timestamp, n_answers bigint, n_zero bigint, zero_total bigint",
    "count_since_reset": "request_id bigint, pod string, received_at timestamp, is_reset boolean, alert_counter bigint",
    "alert_episodes": "pod string, fired_at timestamp, resolved_at timestamp, peak bigint",
    "alerts_by_rule": (
        "rule_id bigint, counter_name string, threshold bigint, pod string, request_id bigint, fired_at timestamp"
    ),
    "stream_service_counters": (
        "pod string, n_answers bigint, zero_total bigint, last_reset_at timestamp, alert_counter bigint"
    ),
    "stream_parse_messages": (
        "message_id bigint, wire_format string, transaction_id bigint, tx_datetime timestamp, customer_id bigint, "
        "terminal_id bigint, tx_amount double, tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, "
        "tx_fraud_scenario bigint"
    ),
    "stream_rejected_messages": "message_id bigint, poll_id bigint, reason string, n_bytes int",
    "stream_clean_across_polls": (
        "message_id bigint, transaction_id bigint, tx_datetime timestamp, customer_id bigint, terminal_id bigint, "
        "tx_amount double, tx_time_seconds bigint, tx_time_days bigint, tx_fraud bigint, tx_fraud_scenario bigint"
    ),
    "stream_score_transactions": (
        "poll_id bigint, message_id bigint, transaction_id bigint, tx_datetime timestamp, customer_id bigint, "
        "terminal_id bigint, tx_amount double, tx_time_seconds bigint, tx_time_days bigint, "
        "percent_fraud_on_terminal float, prediction int"
    ),
    "stream_score_stored_risk": (
        "message_id bigint, transaction_id bigint, terminal_id bigint, percent_fraud_on_terminal float, "
        "probability double, prediction int"
    ),
    "stream_running_terminal_risk": (
        "terminal_id bigint, cnt_transactions bigint, cnt_frauds bigint, percent_fraud_on_terminal float"
    ),
}
