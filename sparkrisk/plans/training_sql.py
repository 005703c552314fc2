"""DuckDB reference queries for ``training``, excluding results that involve model fitting or random sampling."""

from sparkrisk.plans.day_files_sql import COMPLETE_LINES
from sparkrisk.plans.shared_sql import FIELDS
from sparkrisk.plans.transactions_sql import VALID_TRANSACTIONS, with_features

_FEATURES = {
    "terminal": "terminal_id",
    "hour": "hour_tx_datetime",
    "amount": "tx_amount",
    "percent": "fraud_percent",
}
_SCALED_COLUMNS = ", ".join(f"""coalesce(
        ({column} - min({column}::DOUBLE) OVER ()) / nullif(max({column}::DOUBLE) OVER () - min({column}::DOUBLE) OVER (), 0),
        0.5
    ) AS scaled_{suffix}""" for suffix, column in _FEATURES.items())


def _class_balance_sql(transactions_query: str) -> str:
    return f"""
    SELECT count(*) FILTER (tx_fraud = 0) AS n_good, count(*) FILTER (tx_fraud = 1) AS n_fraud,
        count(*) - n_good - n_fraud AS n_other, n_fraud / nullif(n_good + n_fraud, 0) AS fraud_share,
        CASE WHEN n_fraud > 0 THEN greatest(1, n_good // n_fraud) END AS factor
    FROM ({transactions_query})
    """


_COPY_NO = "unnest(generate_series(1, CASE tx_fraud WHEN 0 THEN 1 WHEN 1 THEN factor END)) AS copy_no"

NARROW_TRAINING_ROWS = f"""
SELECT transaction_id, strftime(t.tx_datetime, '%Y-%m-%d %H:%M:%S') AS tx_datetime,
    hour(t.tx_datetime)::INT AS hour_tx_datetime, customer_id, terminal_id,
    coalesce(try_cast(tx_amount AS FLOAT), 'inf'::FLOAT) AS tx_amount, try_cast(tx_fraud AS INT) AS tx_fraud
FROM ({VALID_TRANSACTIONS}) t
"""

FIRST_ROWS = "SELECT * FROM card_transactions ORDER BY ALL NULLS LAST LIMIT 20000"

CLASS_BALANCE = _class_balance_sql(VALID_TRANSACTIONS)

OVERSAMPLED_ROWS = f"SELECT {FIELDS} FROM (SELECT *, {_COPY_NO} FROM ({VALID_TRANSACTIONS}), ({CLASS_BALANCE}))"

SCALED_FEATURES = f"SELECT transaction_id, tx_fraud, {_SCALED_COLUMNS} FROM ({with_features(VALID_TRANSACTIONS)})"

TRAINING_SET = f"""
WITH kept AS (
    SELECT * FROM ({COMPLETE_LINES})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, transaction_id) AND customer_id > 0 AND tx_amount > 0
), copies AS (
    SELECT *, {_COPY_NO} FROM ({with_features("FROM kept")}), ({_class_balance_sql("FROM kept")})
)
SELECT file_name, transaction_id, copy_no::INT AS copy_no, tx_fraud::INT AS tx_fraud, {_SCALED_COLUMNS} FROM copies
"""
