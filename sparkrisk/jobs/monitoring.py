"""Train the random forest demand model and monitor forecast error and drift per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkrisk.operators.demand_model import (
    NUMERIC_FEATURES,
    TARGET,
    filter_complete_readings,
    fit_forest,
    predict,
)
from sparkrisk.operators.drift import check_drift
from sparkrisk.operators.drift_tests import anderson_darling, register
from sparkrisk.operators.periods import Batches, Period
from sparkrisk.operators.regression import forecast_errors, aggregate_metrics
from sparkrisk.scratch import checkpoint
from sparkrisk.sources.run_log import RunLog

EXPERIMENT = "forecast_monitoring"

# Column holding the forecast originally logged with each reading.
LOGGED_FORECAST = "forecast"


def get_monitored_columns(predicted: str) -> list[str]:
    """Return the columns monitored for drift: the numeric features, the target and the prediction."""
    return [*NUMERIC_FEATURES, TARGET, predicted]


def register_anderson_darling() -> str:
    """Register Anderson-Darling as a custom drift test and return its name."""
    return register(anderson_darling())


def fit_and_forecast(readings: DataFrame, reference: Period) -> DataFrame:
    """Fit a random forest on the reference period and return all complete readings with its forecasts."""
    complete_df = filter_complete_readings(readings).drop(LOGGED_FORECAST)
    model = fit_forest(complete_df.where(reference.holds()))
    return predict(complete_df, model).withColumnRenamed("prediction", LOGGED_FORECAST)


def evaluate_batches(
    readings: DataFrame,
    predicted: str,
    batches: Batches,
    reference: Period,
    test: str,
    threshold: float | None = None,
    strict: str = "drifted",
) -> DataFrame:
    """Return each batch with error metrics for ``predicted`` and the share of monitored columns that drifted.

    ``strict`` is an alternative drift criterion, given as a SQL predicate over each column's ``statistic`` and
    ``score``. The share of monitored columns that satisfy it is returned as ``strict_share``.
    """
    columns = get_monitored_columns(predicted)
    errors_df = batches.assign(forecast_errors(readings, TARGET, predicted))
    drift_counts_df = (
        check_drift(readings, batches.against(reference), columns, test, threshold)
        .groupBy("batch_id")
        .agg(
            expr("count_if(drifted) AS n_drifted"),
            expr(f"count_if({strict}) AS n_strict"),
        )
    )
    return (
        batches.ranges.join(
            aggregate_metrics(errors_df, ["batch_id"], ["n_rows", "me", "mae"]),
            "batch_id",
            "left",
        )
        .join(drift_counts_df, "batch_id", "left")
        .selectExpr(
            *batches.ranges.columns,
            "coalesce(n_rows, 0) AS n_rows",
            "round(me, 3) AS me",
            "round(mae, 3) AS mae",
            f"round(coalesce(n_drifted, 0) / {len(columns)}, 3) AS drift_share",
            f"round(coalesce(n_strict, 0) / {len(columns)}, 3) AS strict_share",
        )
    )


def log_batches(results: DataFrame, run_log: RunLog) -> DataFrame:
    """Log one run per row of the ``evaluate_batches`` output and return the logged rows."""
    results = checkpoint(results)
    param_columns = {"begin": "begin_ts", "end": "end_ts"}
    run_log.log_results(
        results, EXPERIMENT, "batch_id", param_columns, ["me", "mae", "drift_share"]
    )
    return results.drop(*param_columns.values())
