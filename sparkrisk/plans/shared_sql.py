"""DuckDB SQL fragments shared by the ``*_sql`` modules, intentionally independent of the Spark implementation."""

from __future__ import annotations

FIELD_NAMES = (
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
)
FIELDS = ", ".join(FIELD_NAMES)
IS_COMPLETE = (
    " AND ".join(f"{name} IS NOT NULL" for name in FIELD_NAMES)
    + " AND NOT isnan(tx_amount)"
)

ACTIVE_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"
MARGIN = """(
    intercept + w_terminal * terminal_id + w_hour * hour_tx_datetime + w_amount * tx_amount + w_percent * fraud_percent
)"""


def strict_cast_sql(name: str, text_expr: str) -> str:
    """Return SQL that casts ``text_expr`` to the named field's type, yielding null for malformed values."""
    if name == "tx_datetime":
        pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"
        cast_expr = f"try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S')"
        return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND {text_expr} NOT LIKE '0000%' THEN {cast_expr} END"
    if name in ("tx_amount", "hour_tx_datetime", "percent_fraud_on_terminal"):
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        cast_expr = f"try_cast({text_expr} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"
    return rf"CASE WHEN regexp_full_match({text_expr}, '[+-]?\d+') THEN try_cast({text_expr} AS BIGINT) END"


def fraud_percent_sql(fraud_count: str, total_count: str) -> str:
    """Return SQL for the fraud percentage, rounded half up to two decimals; null if the fraud count is zero."""
    return (
        f"(floor(10000 * nullif({fraud_count}, 0) / {total_count} + 0.5) / 100)::DOUBLE"
    )


def repair_customer_id_sql(customer_id: str) -> str:
    """Return SQL for the absolute value of the customer ID, yielding null on BIGINT overflow."""
    return f"try_cast(abs({customer_id}::HUGEINT) AS BIGINT)"


def seconds_to_days_sql(seconds: str) -> str:
    """Return SQL that converts seconds to whole days using floor division."""
    return (
        f"(({seconds}::HUGEINT - ({seconds} % 86400 + 86400) % 86400) // 86400)::BIGINT"
    )


def bin_index_sql(value: str) -> str:
    """Return SQL for the bin index of ``value``, using 20 equal-width bins between columns ``low`` and ``high``."""
    return f"(CASE WHEN high = low THEN 0 ELSE least(19, floor(20 * ({value} - low) / (high - low))) END)::INT"
