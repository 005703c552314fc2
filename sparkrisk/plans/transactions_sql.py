"""DuckDB reference queries for ``transactions``."""

from sparkrisk.plans.shared_sql import (
    FIELD_NAMES,
    IS_COMPLETE,
    seconds_to_days_sql,
    fraud_percent_sql,
    repair_customer_id_sql,
)

VALID_TRANSACTIONS = "SELECT * FROM card_transactions WHERE customer_id > 0 AND tx_amount > 0 AND isfinite(tx_amount)"


def with_features(transactions_query: str) -> str:
    """Return SQL that adds ``hour_tx_datetime`` and ``fraud_percent`` and drops rows with missing model features."""
    percent_expr = fraud_percent_sql(
        "count(*) FILTER (tx_fraud = 1) OVER terminal", "count(*) OVER terminal"
    )
    return f"""
    SELECT *, hour(tx_datetime) AS hour_tx_datetime, {percent_expr} AS fraud_percent
    FROM ({transactions_query}) WHERE terminal_id IS NOT NULL
    WINDOW terminal AS (PARTITION BY terminal_id)
    QUALIFY fraud_percent IS NOT NULL AND tx_datetime IS NOT NULL
    """


DAILY_RETAINED_COUNTS = f"""
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_rows, count(*) FILTER ({IS_COMPLETE}) AS n_complete,
    count(DISTINCT transaction_id) FILTER ({IS_COMPLETE}) AS n_kept, n_kept / n_rows AS kept_share
FROM card_transactions GROUP BY tx_date
"""

LATEST_COMPLETE_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM card_transactions WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {" DESC, ".join(FIELD_NAMES)} DESC) = 1
"""

REPAIRED_ROWS = f"""
SELECT * REPLACE (
    coalesce(terminal_id, 0) AS terminal_id,
    {repair_customer_id_sql("customer_id")} AS customer_id,
    CASE WHEN tx_time_days IS NOT NULL THEN coalesce({seconds_to_days_sql("tx_time_seconds")}, tx_time_days) END AS tx_time_days
)
FROM card_transactions WHERE tx_datetime IS NOT NULL
"""

TABLE_WITH_LAST_DAY_CLEANED = f"""
SELECT tx_datetime::DATE AS tx_date, * FROM card_transactions
WHERE tx_datetime IS NULL OR tx_date < (SELECT max(tx_datetime)::DATE FROM card_transactions) OR ({IS_COMPLETE})
"""

TERMINAL_RISK = f"""
SELECT terminal_id, count(*) AS cnt_transactions,
    nullif(count(terminal_id) FILTER (tx_fraud = 1), 0) AS cnt_frauds,
    {fraud_percent_sql("cnt_frauds", "cnt_transactions")}::FLOAT AS percent_fraud_on_terminal
FROM ({VALID_TRANSACTIONS}) GROUP BY terminal_id
"""

ROWS_WITH_TERMINAL_RISK = f"SELECT * FROM ({VALID_TRANSACTIONS}) LEFT JOIN ({TERMINAL_RISK}) USING (terminal_id)"

ROWS_WITH_PRIOR_RISK = f"""
WITH counted AS (
    SELECT transaction_id, tx_datetime, terminal_id, tx_fraud,
        count(terminal_id) FILTER (tx_datetime IS NOT NULL) OVER earlier AS prior_transactions,
        count(terminal_id) FILTER (tx_datetime IS NOT NULL AND tx_fraud = 1) OVER earlier AS prior_frauds
    FROM ({VALID_TRANSACTIONS})
    WINDOW earlier AS (
        PARTITION BY terminal_id, tx_datetime IS NULL ORDER BY tx_datetime::DATE
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, {fraud_percent_sql("prior_frauds", "prior_transactions")}::FLOAT AS prior_percent FROM counted
"""
