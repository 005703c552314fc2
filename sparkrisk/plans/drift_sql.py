"""DuckDB reference queries for the ``drift`` results that can be computed exactly."""

import numpy as np

from sparkrisk.plans.quality_sql import BATCH_READINGS, IN_REFERENCE
from sparkrisk.plans.service_sql import VALID_REQUESTS
from sparkrisk.plans.shared_sql import bin_index_sql
from sparkrisk.plans.transactions_sql import VALID_TRANSACTIONS, with_features

NUMERIC_COLUMNS = (
    "temp",
    "atemp",
    "hum",
    "windspeed",
    "mnth",
    "hr",
    "weekday",
    "cnt",
    "forecast",
)
_CATEGORICAL_COLUMNS = ("season", "holiday", "workingday")

_BOTH_PERIODS = f"""
SELECT *, 0 AS scope, {IN_REFERENCE} AS is_reference FROM rental_hours
WHERE is_reference OR dteday BETWEEN '2011-02-14' AND '2011-02-21'
"""
_SAMPLE_SIZE_COLUMNS = "column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current"


def batches_and_reference(scope_expr: str) -> str:
    """Build SQL for each batch's current and reference readings; ``scope_expr`` is the comparison's grouping key."""
    return f"""
    SELECT *, {scope_expr} AS scope, false AS is_reference FROM ({BATCH_READINGS}) UNION ALL BY NAME
    SELECT *, {scope_expr} AS scope, true AS is_reference FROM rental_hours, monitor_batches WHERE {IN_REFERENCE}
    """


def _unpivot_sql(source_sql: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT * FROM (
        SELECT scope, is_reference, unnest({list(columns)}) AS column_name,
            unnest([{", ".join(columns)}]::DOUBLE[]) AS v
        FROM ({source_sql})
    ) WHERE isfinite(v)
    """


def _distribution_sql(source_sql: str, columns: tuple[str, ...]) -> str:
    """Build SQL for the empirical distributions of the reference and current samples.

    Each distinct value ``v`` has counts ``r``/``c``, cumulative counts ``cr``/``cc`` and sample sizes ``n``/``m``.
    """
    return f"""
    SELECT scope, column_name, v, count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c,
        sum(r::DOUBLE) OVER upto AS cr, sum(c::DOUBLE) OVER upto AS cc,
        sum(r::DOUBLE) OVER whole AS n, sum(c::DOUBLE) OVER whole AS m,
        lead(v) OVER upto - v AS width, sum(v * r) OVER whole / n AS mean
    FROM ({_unpivot_sql(source_sql, columns)}) GROUP BY scope, column_name, v
    WINDOW whole AS (PARTITION BY scope, column_name), upto AS (PARTITION BY scope, column_name ORDER BY v)
    QUALIFY n > 0 AND m > 0
    """


def _drift_statistics_sql(source_sql: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT scope, column_name, n, m, count(*) AS k, max(abs(cr / n - cc / m)) AS ks, ks * sqrt(n * m / (n + m)) AS z,
        coalesce(sum(abs(cr / n - cc / m) * width), 0) AS moved,
        moved / greatest(0.001, sqrt(sum(r * pow(v - mean, 2)) / n)) AS normed,
        sum(pow(r - (r + c) * n / (n + m), 2) / ((r + c) * n / (n + m))
            + pow(c - (r + c) * m / (n + m), 2) / ((r + c) * m / (n + m))) AS chi,
        sqrt(greatest(0, sum(
            CASE WHEN r > 0 THEN r / n * ln(r / n / ((r / n + c / m) / 2)) ELSE 0 END
            + CASE WHEN c > 0 THEN c / m * ln(c / m / ((r / n + c / m) / 2)) ELSE 0 END
        ) / 2)) AS js
    FROM ({_distribution_sql(source_sql, columns)}) GROUP BY scope, column_name, n, m
    """


def anderson_statistics(source_sql: str) -> str:
    """Build SQL for the Anderson-Darling statistic: Scholz and Stephens, equations 7 and 4, with explicit sums."""
    return f"""
    WITH terms AS (
        SELECT *, r + c AS l, cr + cc - l / 2 AS b, n + m AS total FROM ({_distribution_sql(source_sql, NUMERIC_COLUMNS)})
    ), raw AS (
        SELECT scope, column_name, n, m, total, count(*) AS k, 1 / n + 1 / m AS inverse,
            (total - 1) / total * sum(
                l / total * (pow(total * (cr - r / 2) - n * b, 2) / n + pow(total * (cc - c / 2) - m * b, 2) / m)
                / nullif(b * (total - b) - total * l / 4, 0)
            ) AS a2
        FROM terms GROUP BY scope, column_name, n, m, total
    ), tails AS (
        SELECT total, i, sum(1 / i) OVER (PARTITION BY total ORDER BY i DESC) - 1 / i AS beyond
        FROM (SELECT total, unnest(range(1, total::BIGINT)) AS i FROM (SELECT DISTINCT total FROM raw))
    ), sums AS (
        SELECT total, sum(1 / i) AS h, sum(beyond / (total - i)) AS g FROM tails GROUP BY total
    )
    SELECT scope, column_name, n, m, CASE WHEN total >= 4 AND k > 1 THEN (a2 - 1) / sqrt((
        ((4 * g - 6) + (10 - 6 * g) * inverse) * pow(total, 3)
        + ((2 * g - 4) * 4 + 8 * h * 2 + (2 * g - 14 * h - 4) * inverse - 8 * h + 4 * g - 6) * pow(total, 2)
        + ((6 * h + 2 * g - 2) * 4 + (4 * h - 4 * g + 6) * 2 + (2 * h - 6) * inverse + 4 * h) * total
        + (2 * h + 6) * 4 - 4 * h * 2
    ) / ((total - 1) * (total - 2) * (total - 3))) END AS statistic
    FROM raw JOIN sums USING (total)
    """


_KS_P_VALUE = """CASE WHEN z < 0.1 THEN 1
    ELSE 2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * z * z) FOR j IN range(1, 100)]) END"""
_CHI_SQUARE_P_VALUE = """CASE WHEN k = 1 OR chi = 0 THEN 1 WHEN chi > 1000 + 3 * k THEN 0 ELSE 1 - list_sum([
    exp(((k - 1) / 2 + j) * ln(chi / 2) - chi / 2 - lgamma((k - 1) / 2 + j + 1)) FOR j IN range(2000 + 3 * k)
]) END"""
_ANDERSON_FIT = np.polyfit(
    [0.325, 1.226, 1.961, 2.718, 3.752, 4.592, 6.546],
    np.log([0.25, 0.1, 0.05, 0.025, 0.01, 0.005, 0.001]),
    2,
)
_NUMERIC_STATISTICS = _drift_statistics_sql(_BOTH_PERIODS, NUMERIC_COLUMNS)
_CATEGORICAL_STATISTICS = _drift_statistics_sql(_BOTH_PERIODS, _CATEGORICAL_COLUMNS)

KS_TESTS = f"""
SELECT {_SAMPLE_SIZE_COLUMNS}, ks AS statistic, round({_KS_P_VALUE}, 6) AS p_value, {_KS_P_VALUE} < 0.05 AS drifted FROM ({_NUMERIC_STATISTICS})
"""

WASSERSTEIN_DISTANCES = f"""
SELECT {_SAMPLE_SIZE_COLUMNS}, moved AS distance, normed AS normed_distance, normed >= 0.1 AS drifted FROM ({_NUMERIC_STATISTICS})
"""

CHI_SQUARE_TESTS = f"""
SELECT {_SAMPLE_SIZE_COLUMNS}, round(chi, 6) AS statistic, (k - 1)::INT AS dof, round({_CHI_SQUARE_P_VALUE}, 6) AS p_value,
    {_CHI_SQUARE_P_VALUE} < 0.05 AS drifted
FROM ({_CATEGORICAL_STATISTICS})
"""

JENSEN_SHANNON_DISTANCES = f"""
SELECT {_SAMPLE_SIZE_COLUMNS}, round(js, 6) AS distance, js >= 0.1 AS drifted FROM ({_CATEGORICAL_STATISTICS})
"""

ANDERSON_TESTS = f"""
SELECT {_SAMPLE_SIZE_COLUMNS}, statistic,
    CASE WHEN statistic < 0.325 THEN 0.25 WHEN statistic > 6.546 THEN 0.001
        ELSE exp({_ANDERSON_FIT[0]} * statistic * statistic + {_ANDERSON_FIT[1]} * statistic + {_ANDERSON_FIT[2]})
    END AS p_value,
    coalesce(p_value < 0.9, false) AS drifted, coalesce(statistic > 1.961, false) AS drifted_strict
FROM ({anderson_statistics(_BOTH_PERIODS)})
"""

DRIFT_REPORT = f"""
WITH chosen AS (
    SELECT column_name,
        if(n > 1000, if(k <= 5, 'jensenshannon', 'wasserstein'), if(k <= 5, 'chisquare', 'ks')) AS test_name,
        if(n > 1000, if(k <= 5, js, normed), if(k <= 5, {_CHI_SQUARE_P_VALUE}, {_KS_P_VALUE})) AS exact,
        if(n > 1000, exact >= 0.1, exact < 0.05) AS drifted
    FROM ({_NUMERIC_STATISTICS})
)
SELECT column_name, test_name, round(exact, 6) AS score, drifted,
    avg(drifted::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM chosen
"""

SHARED_HISTOGRAMS = f"""
WITH bounded AS (
    SELECT *, min(v) OVER (PARTITION BY column_name) AS low, max(v) OVER (PARTITION BY column_name) AS high
    FROM ({_unpivot_sql(_BOTH_PERIODS, NUMERIC_COLUMNS)})
)
SELECT column_name, {bin_index_sql("v")} AS bin,
    count(*) FILTER (is_reference) AS n_reference, count(*) FILTER (NOT is_reference) AS n_current,
    n_reference / nullif(sum(n_reference) OVER (PARTITION BY column_name), 0) AS reference_share,
    n_current / nullif(sum(n_current) OVER (PARTITION BY column_name), 0) AS current_share
FROM bounded GROUP BY column_name, bin
"""

STATION_DRIFT = f"""
SELECT batch_id, station_id, count(z)::INT AS n_tested,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (z > 1.3581), '') AS drifted_columns,
    avg((z > 1.3581)::INT) AS drift_share, coalesce(drift_share >= 0.5, false) AS dataset_drift
FROM (SELECT DISTINCT batch_id, station_id FROM ({BATCH_READINGS}))
LEFT JOIN ({_drift_statistics_sql(batches_and_reference("[batch_id, station_id]"), NUMERIC_COLUMNS)}) ON scope = [batch_id, station_id]
GROUP BY batch_id, station_id
"""

_DATED_TRANSACTIONS = f"SELECT tx_datetime::DATE AS tx_date, tx_amount, hour(tx_datetime) AS hour FROM ({VALID_TRANSACTIONS})"
_DAYS_AND_FIRST_WEEK = f"""
SELECT scope, tx_date != scope AS is_reference, tx_amount, hour
FROM (SELECT DISTINCT tx_date AS scope FROM ({_DATED_TRANSACTIONS}) WHERE tx_date > '2024-03-07')
JOIN ({_DATED_TRANSACTIONS}) ON tx_date = scope OR tx_date BETWEEN '2024-03-01' AND '2024-03-07'
"""

EXACT_DAILY_TRANSACTION_DRIFT = f"""
SELECT scope AS tx_date, {_SAMPLE_SIZE_COLUMNS}, ks AS statistic FROM ({_drift_statistics_sql(_DAYS_AND_FIRST_WEEK, ("tx_amount", "hour"))})
"""

_SKEW_FEATURES = ("hour", "amount", "percent")
_SKEW_VALUES = "0 AS scope, hour_tx_datetime::DOUBLE AS hour, tx_amount AS amount, fraud_percent AS percent"

TRAINING_SERVING_SKEW = f"""
WITH sides AS (
    SELECT true AS is_reference, {_SKEW_VALUES} FROM ({with_features(VALID_TRANSACTIONS)})
    UNION ALL SELECT false, {_SKEW_VALUES} FROM ({VALID_REQUESTS})
)
SELECT column_name AS feature,
    count(*) FILTER (is_reference) AS n_training, count(*) FILTER (NOT is_reference) AS n_serving,
    avg(v) FILTER (is_reference) AS mean_training, avg(v) FILTER (NOT is_reference) AS mean_serving,
    max(ks) AS ks_statistic
FROM (SELECT unnest({list(_SKEW_FEATURES)}) AS column_name)
LEFT JOIN ({_unpivot_sql("FROM sides", _SKEW_FEATURES)}) USING (column_name)
LEFT JOIN ({_drift_statistics_sql("FROM sides", _SKEW_FEATURES)}) USING (column_name)
GROUP BY column_name
"""
