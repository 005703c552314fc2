"""Input table schemas. Timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from collections.abc import Mapping

# The nine transaction fields, in the order they appear in files and messages.
TRANSACTION_FIELDS = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_time_seconds": "bigint",
    "tx_time_days": "bigint",
    "tx_fraud": "bigint",
    "tx_fraud_scenario": "bigint",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


SCHEMAS = {
    "card_transactions": to_ddl(TRANSACTION_FIELDS),
    "day_file_lines": "line_id bigint, file_name string, line_text string",
    "result_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "tx_messages": (
        "message_id bigint, poll_id bigint, topic_partition int, msg_offset bigint, sent_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "scoring_requests": "request_id bigint, received_at timestamp, pod string, request_body string",
    "saved_models": (
        "model_id bigint, saved_at timestamp, intercept double, w_terminal double, w_hour double, "
        "w_amount double, w_percent double"
    ),
    "order_items": (
        "order_item_id bigint, customer_id bigint, order_item_work_dt timestamp, order_item_create_dt timestamp, "
        "order_qty_cnt bigint, order_cost_with_tax_amt float, item_name string"
    ),
    "feature_requests": "lookup_id bigint, customer_id bigint, event_timestamp timestamp, tax_value float",
    "rental_hours": (
        "reading_id bigint, station_id bigint, dteday date, hr int, season int, mnth int, weekday int, "
        "holiday int, workingday int, weathersit int, temp double, atemp double, hum double, windspeed double, "
        "cnt bigint, forecast double"
    ),
    "monitor_batches": "batch_id bigint, begin_ts timestamp, end_ts timestamp",
    "model_runs": (
        "run_id bigint, experiment_id bigint, run_name string, run_status string, started_at timestamp, "
        "ended_at timestamp, params array<struct<param_key: string, param_value: string>>"
    ),
    "run_metrics": "run_id bigint, metric_key string, metric_value double, metric_step bigint, logged_at timestamp",
    "alert_rules": "rule_id bigint, counter_name string, threshold bigint",
}
