"""DuckDB reference queries for the ``evaluation`` results that can be computed exactly."""

from sparkrisk.plans.shared_sql import MARGIN
from sparkrisk.plans.transactions_sql import VALID_TRANSACTIONS, with_features

MARGINS = f"""
SELECT *, {MARGIN} AS margin, model_id = (SELECT max(model_id) FROM saved_models) AS in_service
FROM ({with_features(VALID_TRANSACTIONS)}), saved_models
"""
LABELLED_MARGINS = f"SELECT * FROM ({MARGINS}) WHERE tx_fraud IN (0, 1)"

_CONFUSION_COUNTS = """
    count(*) FILTER (margin > 0 AND tx_fraud = 1) AS tp, count(*) FILTER (margin > 0 AND tx_fraud = 0) AS fp,
    count(*) FILTER (margin <= 0 AND tx_fraud = 1) AS fn, count(*) FILTER (margin <= 0 AND tx_fraud = 0) AS tn
"""
_F1 = "2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"

SCORED_TRANSACTIONS = f"""
SELECT transaction_id, tx_datetime, terminal_id, tx_amount, fraud_percent::FLOAT AS percent_fraud_on_terminal,
    1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
FROM ({MARGINS}) WHERE in_service
"""

REVERSED_DECISIONS = f"""
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY model_id DESC) AS age FROM saved_models),
before AS (
    SELECT t.*, model_id AS from_model_id, {MARGIN} > 0 AS was_flagged
    FROM ({with_features(VALID_TRANSACTIONS)}) t, ranked WHERE age = 1
)
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, from_model_id, model_id AS to_model_id,
    if(was_flagged, 'released', 'flagged') AS decision, 1 / (1 + exp(-({MARGIN}))) AS probability
FROM before, ranked WHERE age = 2 AND was_flagged != ({MARGIN} > 0)
"""

CONFUSION_METRICS = f"""
SELECT model_id, {_CONFUSION_COUNTS}, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall, {_F1},
    fp / nullif(fp + tn, 0) AS false_reject_rate
FROM saved_models LEFT JOIN ({LABELLED_MARGINS}) USING (model_id) GROUP BY model_id
"""

# Compute ROC AUC from the Mann-Whitney rank sum.
ROC_AREAS = f"""
WITH ranked AS (
    SELECT model_id, tx_fraud,
        rank() OVER (PARTITION BY model_id ORDER BY margin) + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2
            AS midrank
    FROM ({LABELLED_MARGINS})
)
SELECT model_id, count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_good,
    (sum(midrank) FILTER (tx_fraud = 1) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_good, 0) AS auc
FROM saved_models LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""

BEST_THRESHOLDS = f"""
WITH counts AS (
    SELECT model_id, margin, count(*) FILTER (tx_fraud = 1) AS frauds, count(*) FILTER (tx_fraud = 0) AS goods
    FROM ({LABELLED_MARGINS}) GROUP BY model_id, margin
), candidates AS (
    SELECT model_id, margin, (sum(frauds) OVER flagged)::BIGINT AS tp, (sum(goods) OVER flagged)::BIGINT AS fp,
        (sum(frauds) OVER whole)::BIGINT - tp AS fn, (sum(goods) OVER whole)::BIGINT - fp AS tn
    FROM counts
    WINDOW whole AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY margin DESC)
)
SELECT model_id, 1 / (1 + exp(-margin)) AS threshold, tp, fp, fn, tn, {_F1}
FROM candidates WHERE 20 * fp <= fp + tn
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, margin DESC) = 1
"""

DAILY_REJECT_RATES = f"""
SELECT tx_datetime::DATE AS tx_date, {_CONFUSION_COUNTS}, {_F1},
    fp / nullif(fp + tn, 0) AS false_reject_rate, 20 * fp > fp + tn AS over_limit
FROM ({LABELLED_MARGINS}) WHERE in_service GROUP BY tx_date
"""

RECALL_PER_SCENARIO = f"""
SELECT model_id, tx_fraud_scenario, count(*) AS n_fraud, count(*) FILTER (margin > 0) AS n_caught,
    n_caught / n_fraud AS fraud_recall
FROM ({MARGINS}) WHERE tx_fraud = 1 GROUP BY model_id, tx_fraud_scenario
"""
