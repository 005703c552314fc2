"""DuckDB reference queries for ``quality``, excluding approximate results."""

from statistics import NormalDist

from sparkrisk.plans.shared_sql import bin_index_sql

HOURLY_READINGS = (
    "SELECT *, dteday::TIMESTAMP + to_hours(hr) AS hour_ts FROM rental_hours"
)
BATCH_READINGS = f"SELECT * FROM ({HOURLY_READINGS}) JOIN monitor_batches ON hour_ts BETWEEN begin_ts AND end_ts"
IN_REFERENCE = "dteday BETWEEN '2011-01-01' AND '2011-01-28'"

_HAS_ERROR = "cnt IS NOT NULL AND isfinite(forecast)"
BATCH_ERRORS = (
    f"SELECT *, forecast - cnt AS error FROM ({BATCH_READINGS}) WHERE {_HAS_ERROR}"
)
_ERRORS = f"""
SELECT *, forecast - cnt AS error, 100 * abs(error / nullif(cnt, 0)) AS ape,
    CASE WHEN {IN_REFERENCE} THEN 'reference' ELSE 'current' END AS period
FROM ({HOURLY_READINGS}) WHERE {_HAS_ERROR} AND dteday BETWEEN '2011-01-01' AND '2011-02-28'
"""
_MEAN_ERROR_METRICS = "count(*) AS n_rows, avg(error) AS me, avg(abs(error)) AS mae"
_RMSE = "sqrt(avg(error * error)) AS rmse"

NUMBERED_BATCH_READINGS = f"""
SELECT batch_id, reading_id, row_number() OVER (PARTITION BY batch_id ORDER BY hour_ts, reading_id) AS position,
    hour_ts, station_id, cnt, forecast
FROM ({BATCH_READINGS})
"""

PERIOD_QUALITY = f"""
SELECT period, {_MEAN_ERROR_METRICS}, avg(ape) AS mape, {_RMSE}, 1 - sum(error * error) / nullif(var_pop(cnt) * count(*), 0) AS r2,
    max(abs(error)) AS max_abs_error, stddev_samp(error) AS error_std, stddev_samp(abs(error)) AS abs_error_std,
    stddev_samp(ape) AS ape_std
FROM ({_ERRORS}) GROUP BY period
"""

BATCH_QUALITY = f"""
SELECT batch_id, {_MEAN_ERROR_METRICS}, {_RMSE}, max(abs(error)) AS max_abs_error FROM ({BATCH_ERRORS}) GROUP BY batch_id
"""

STATION_QUALITY = f"""
SELECT c.*, coalesce(r.n_rows, 0) AS reference_rows, r.me AS reference_me, r.mae AS reference_mae
FROM (SELECT batch_id, station_id, {_MEAN_ERROR_METRICS}, {_RMSE} FROM ({BATCH_ERRORS}) GROUP BY ALL) c
LEFT JOIN (SELECT station_id, {_MEAN_ERROR_METRICS} FROM ({_ERRORS}) WHERE period = 'reference' GROUP BY ALL) r USING (station_id)
"""

HOURLY_ERRORS = f"""
SELECT period, hour_ts, count(*) AS n_rows, avg(cnt) AS mean_actual, avg(forecast) AS mean_forecast,
    avg(error) AS mean_error, stddev_samp(error) AS error_std, avg(ape) AS mape
FROM ({_ERRORS}) GROUP BY ALL
"""

ERROR_HISTOGRAM = f"""
WITH bounded AS (SELECT period, error, min(error) OVER () AS low, max(error) OVER () AS high FROM ({_ERRORS}))
SELECT period, bin::INT AS bin, low + bin * (high - low) / 20 AS bin_start,
    count(*) FILTER ({bin_index_sql("error")} = bin) AS n_rows, n_rows / count(*) AS share
FROM bounded, range(20) bins(bin) GROUP BY period, bin, low, high
"""

_NORMAL_QUANTILES = [round(NormalDist().inv_cdf(pct / 100), 6) for pct in range(1, 100)]

ERROR_PERCENTILES = f"""
WITH found AS (
    SELECT period, quantile_cont(error, {[pct / 100 for pct in range(1, 100)]}) AS errors
    FROM ({_ERRORS}) GROUP BY period
)
SELECT period, pct::INT AS pct, round(errors[pct], 6) AS error_quantile,
    {_NORMAL_QUANTILES}[pct]::DOUBLE AS normal_quantile
FROM found, range(1, 100) percents(pct)
"""

_GROUPED_ERRORS = f"""
SELECT *, CASE WHEN error <= quantile_cont(error, 0.05) OVER (PARTITION BY period) THEN 'under'
               WHEN error >= quantile_cont(error, 0.95) OVER (PARTITION BY period) THEN 'over'
               ELSE 'majority' END AS error_group
FROM ({_ERRORS})
"""

ERROR_GROUPS = f"""
SELECT period, error_group, count(*) AS n_rows, avg(error) AS mean_error, stddev_samp(error) AS error_std,
    min(error) AS min_error, max(error) AS max_error
FROM ({_GROUPED_ERRORS}) GROUP BY ALL
"""


def _feature_mean_sql(feature: str) -> str:
    return f"""SELECT period, error_group, '{feature}' AS feature,
        avg({feature}) FILTER (isfinite({feature})) AS typical
    FROM grouped GROUP BY ALL"""


def _feature_mode_sql(feature: str) -> str:
    return f"""SELECT period, error_group, '{feature}', first({feature} ORDER BY n DESC, {feature})
    FROM (SELECT period, error_group, {feature}, count({feature}) AS n FROM grouped GROUP BY ALL) GROUP BY ALL"""


_TYPICAL_VALUE_QUERIES = [
    *map(
        _feature_mean_sql,
        ("temp", "atemp", "hum", "windspeed", "mnth", "hr", "weekday"),
    ),
    *map(_feature_mode_sql, ("season", "holiday", "workingday")),
]

ERROR_BIAS = f"""
WITH grouped AS ({_GROUPED_ERRORS})
SELECT period, feature, max(typical) FILTER (error_group = 'under') AS under_value,
    max(typical) FILTER (error_group = 'majority') AS majority_value,
    max(typical) FILTER (error_group = 'over') AS over_value
FROM ({" UNION ALL ".join(_TYPICAL_VALUE_QUERIES)}) GROUP BY ALL
"""

SCATTER_GRID = f"""
WITH bounded AS (
    SELECT *, min(least(cnt, forecast)) OVER () AS low, max(greatest(cnt, forecast)) OVER () AS high FROM ({_ERRORS})
)
SELECT period, {bin_index_sql("cnt")} AS actual_bin, {bin_index_sql("forecast")} AS forecast_bin,
    count(*) AS n_rows, avg(cnt) AS mean_actual, avg(forecast) AS mean_forecast
FROM bounded GROUP BY ALL
"""
