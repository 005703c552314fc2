"""DuckDB reference queries for ``service``."""

from sparkrisk.plans.shared_sql import MARGIN, ACTIVE_MODEL, strict_cast_sql

_REQUEST_KEYS = (
    "terminal_id",
    "hour_tx_datetime",
    "tx_amount",
    "percent_fraud_on_terminal",
)
_LAST_JSON_VALUES = ", ".join(
    f"arg_max_null(value ->> '$', id) FILTER (key = '{key}') AS {key}"
    for key in _REQUEST_KEYS
)

VALID_REQUESTS = f"""
WITH members AS (
    SELECT request_id, received_at, pod, {_LAST_JSON_VALUES}
    FROM scoring_requests, json_each(CASE WHEN json_valid(request_body) THEN request_body END) GROUP BY ALL
), typed AS (
    SELECT request_id, received_at, pod, {", ".join(f"{strict_cast_sql(key, key)} AS {key}" for key in _REQUEST_KEYS)} FROM members
)
SELECT *, percent_fraud_on_terminal AS fraud_percent FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

SCORED_REQUESTS = (
    f"SELECT r.*, ({MARGIN} > 0)::INT AS pred FROM ({VALID_REQUESTS}) r, {ACTIVE_MODEL}"
)

OUTCOMES_PER_MINUTE = f"""
WITH judged AS (
    SELECT *, request_id IN (SELECT request_id FROM ({VALID_REQUESTS})) AS valid,
        CASE WHEN json_valid(request_body) THEN json_type(request_body) = 'OBJECT' ELSE false END AS is_object
    FROM scoring_requests
)
SELECT pod, date_trunc('minute', received_at) AS interval_start, count(*) AS n_requests,
    count(*) FILTER (valid) AS n_answered, count(*) FILTER (NOT is_object) AS n_not_json,
    n_requests - n_answered - n_not_json AS n_bad_field, 1 - n_answered / n_requests AS error_share
FROM judged GROUP BY pod, interval_start
"""

ZERO_PREDICTION_COUNTS = f"""
SELECT pod, time_bucket(INTERVAL 10 SECOND, received_at) AS interval_start,
    count(*) AS n_answers, count(*) FILTER (pred = 0) AS n_zero,
    (sum(n_zero) OVER (PARTITION BY pod ORDER BY interval_start))::BIGINT AS zero_total
FROM ({SCORED_REQUESTS}) GROUP BY pod, interval_start
"""

ALERT_COUNTERS = f"""
WITH spells AS (
    SELECT request_id, pod, received_at, terminal_id = 13 AS is_reset,
        count(*) FILTER (terminal_id = 13) OVER (PARTITION BY pod ORDER BY received_at, request_id) AS spell
    FROM ({VALID_REQUESTS})
)
SELECT request_id, pod, received_at, is_reset,
    count(*) FILTER (NOT is_reset) OVER (PARTITION BY pod, spell ORDER BY received_at, request_id) AS alert_counter
FROM spells
"""

ALERT_EPISODES = f"""
WITH looking_ahead AS (
    SELECT *, min(received_at) FILTER (is_reset) OVER onwards AS resolved_at,
        count(*) FILTER (is_reset) OVER onwards AS resets_left
    FROM ({ALERT_COUNTERS}) WINDOW onwards AS (PARTITION BY pod ORDER BY received_at DESC, request_id DESC)
)
SELECT pod, received_at AS fired_at, resolved_at, max(alert_counter) OVER (PARTITION BY pod, resets_left) AS peak
FROM looking_ahead QUALIFY alert_counter = 100
"""

FIRED_RULES = f"""
WITH counters AS (
    SELECT c.*, pred, count(*) FILTER (pred = 0) OVER (PARTITION BY c.pod ORDER BY c.received_at, request_id) AS zeros
    FROM ({ALERT_COUNTERS}) c JOIN ({SCORED_REQUESTS}) USING (request_id)
)
SELECT alert_rules.*, pod, request_id, received_at AS fired_at FROM counters, alert_rules
WHERE counter_name = 'alert_counter' AND NOT is_reset AND alert_counter = threshold
    OR counter_name = 'zero_answered' AND pred = 0 AND zeros = threshold
"""

FINAL_COUNTERS = f"""
SELECT c.pod, count(*) AS n_answers, count(*) FILTER (pred = 0) AS zero_total,
    max(c.received_at) FILTER (is_reset) AS last_reset_at,
    last(alert_counter ORDER BY c.received_at, request_id) AS alert_counter
FROM ({ALERT_COUNTERS}) c JOIN ({SCORED_REQUESTS}) USING (request_id) GROUP BY c.pod
"""
