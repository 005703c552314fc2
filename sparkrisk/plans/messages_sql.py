"""DuckDB reference queries for the deterministic results of ``messages``."""

from sparkrisk.plans.shared_sql import (
    FIELD_NAMES,
    FIELDS,
    MARGIN,
    ACTIVE_MODEL,
    seconds_to_days_sql,
    fraud_percent_sql,
    repair_customer_id_sql,
    strict_cast_sql,
)
from sparkrisk.plans.transactions_sql import TERMINAL_RISK

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(13)"
_MESSAGE_FIELDS = FIELD_NAMES[:7]


def _text_field_sql(name: str, position: int) -> str:
    text_expr = f"trim(parts[{position}], {_WHITESPACE_CHARS})"
    return strict_cast_sql(
        name, text_expr if position <= 2 else f"coalesce(nullif({text_expr}, ''), '0')"
    )


def _json_field_sql(name: str, position: int) -> str:
    if name not in _MESSAGE_FIELDS:
        return "NULL"
    if name == "tx_datetime":
        text_expr = f"(json_{name} ->> '$')"
        return f"CASE WHEN {text_expr}[11] = 'T' THEN {strict_cast_sql(name, f'''replace({text_expr}, 'T', ' ')''')} END"
    text_expr = f"json_{name}::VARCHAR"
    return strict_cast_sql(
        name,
        text_expr if position <= 2 else f"coalesce(nullif({text_expr}, 'null'), '0')",
    )


_LAST_JSON_VALUES = ", ".join(
    f"arg_max_null(value, id) FILTER (key = '{name.replace('transaction', 'tranaction')}') AS json_{name}"
    for name in _MESSAGE_FIELDS
)
_TYPED_COLUMNS = ", ".join(
    f"if(wire_format = 'json', {_json_field_sql(name, position)}, {_text_field_sql(name, position)}) AS {name}"
    for position, name in enumerate(FIELD_NAMES, 1)
)

_PARSED = f"""
WITH decoded AS (
    SELECT *, trim(try(decode(msg_value)), {_WHITESPACE_CHARS}) AS body, string_split(body, ',') AS parts,
        if(body LIKE '{{%', 'json', 'text') AS wire_format
    FROM tx_messages
), members AS (
    SELECT message_id, {_LAST_JSON_VALUES}
    FROM decoded, json_each(CASE WHEN wire_format = 'json' AND json_valid(body) THEN body END) GROUP BY message_id
), typed AS (
    SELECT decoded.*, {_TYPED_COLUMNS} FROM decoded LEFT JOIN members USING (message_id)
)
SELECT *, CASE
    WHEN msg_value IS NULL OR body = '' THEN 'empty'
    WHEN body IS NULL THEN 'encoding'
    WHEN wire_format = 'json' AND NOT json_valid(body) THEN 'bad_json'
    WHEN wire_format = 'text' AND len(parts) != 9 THEN 'field_count'
    WHEN {" OR ".join(f"{name} IS NULL" for name in _MESSAGE_FIELDS)} THEN 'bad_field'
    WHEN wire_format = 'text' AND (tx_fraud IS NULL OR tx_fraud_scenario IS NULL) THEN 'bad_field'
END AS reason
FROM typed
"""

WELL_FORMED = f"SELECT *, hour(tx_datetime) AS hour_tx_datetime FROM ({_PARSED}) WHERE reason IS NULL"


def _deduplicate_and_repair_sql(partition_by: str) -> str:
    return f"""
    SELECT * REPLACE ({repair_customer_id_sql("customer_id")} AS customer_id, {seconds_to_days_sql("tx_time_seconds")} AS tx_time_days)
    FROM ({WELL_FORMED}) QUALIFY message_id = min(message_id) OVER (PARTITION BY {partition_by})
    """


PUBLISHED_VALUES = """
SELECT transaction_id::VARCHAR AS msg_key, transaction_id, tx_datetime, customer_id, terminal_id,
    CASE WHEN isfinite(tx_amount) THEN tx_amount END AS tx_amount, tx_time_seconds, tx_time_days
FROM card_transactions WHERE transaction_id IS NOT NULL
"""

PARSED_MESSAGES = f"SELECT message_id, wire_format, {FIELDS} FROM ({WELL_FORMED})"

REJECTED_MESSAGES = f"""
SELECT message_id, poll_id, reason, octet_length(msg_value)::INT AS n_bytes FROM ({_PARSED}) WHERE reason IS NOT NULL
"""

DEDUPLICATED_MESSAGES = f"SELECT message_id, {FIELDS} FROM ({_deduplicate_and_repair_sql('transaction_id')})"

POLL_PREDICTIONS = f"""
WITH featured AS (
    SELECT *, {fraud_percent_sql("count(*) FILTER (tx_fraud = 1) OVER terminal", "count(*) OVER terminal")} AS fraud_percent
    FROM ({_deduplicate_and_repair_sql("poll_id, transaction_id")}) WINDOW terminal AS (PARTITION BY poll_id, terminal_id)
)
SELECT poll_id, message_id, {", ".join(_MESSAGE_FIELDS)}, fraud_percent::FLOAT AS percent_fraud_on_terminal,
    ({MARGIN} > 0)::INT AS prediction
FROM featured, {ACTIVE_MODEL}
"""

STORED_RISK_PREDICTIONS = f"""
WITH featured AS (
    SELECT *, coalesce({fraud_percent_sql("cnt_frauds", "cnt_transactions")}, 0) AS fraud_percent
    FROM ({WELL_FORMED}) LEFT JOIN ({TERMINAL_RISK}) USING (terminal_id)
)
SELECT message_id, transaction_id, terminal_id, fraud_percent::FLOAT AS percent_fraud_on_terminal,
    1 / (1 + exp(-{MARGIN})) AS probability, ({MARGIN} > 0)::INT AS prediction
FROM featured, {ACTIVE_MODEL}
"""

STREAM_TERMINAL_RISK = f"""
SELECT terminal_id, count(*) AS cnt_transactions, nullif(count(*) FILTER (tx_fraud = 1), 0) AS cnt_frauds,
    {fraud_percent_sql("cnt_frauds", "cnt_transactions")}::FLOAT AS percent_fraud_on_terminal
FROM ({_deduplicate_and_repair_sql("poll_id, transaction_id")}) GROUP BY terminal_id
"""

POLL_COUNTS = f"""
SELECT poll_id, count(*) AS n_messages, count(*) FILTER (reason IS NULL) AS n_well_formed,
    count(DISTINCT transaction_id) FILTER (reason IS NULL) AS n_kept
FROM ({_PARSED}) GROUP BY poll_id
"""
