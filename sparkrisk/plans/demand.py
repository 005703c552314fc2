"""Queries that train the random forest demand model and monitor forecasts per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparkrisk.jobs.monitoring import (
    LOGGED_FORECAST,
    evaluate_batches,
    log_batches,
    get_monitored_columns,
    register_anderson_darling,
    fit_and_forecast,
)
from sparkrisk.jobs.report import (
    build_report,
    train_forest,
    validate_forest,
    write_forest_reports,
)
from sparkrisk.plans.drift import EXCEEDS_ANDERSON_CRITICAL, MONITOR_THRESHOLD
from sparkrisk.plans.inputs import (
    CURRENT_PERIOD,
    REFERENCE_PERIOD,
    export_hourly_files,
    read_monitoring_batches,
    read_hourly_readings,
)
from sparkrisk.scratch import create_scratch_folder, store
from sparkrisk.sources.hourly_files import read_hourly_files
from sparkrisk.sources.run_log import RunLog


def validate_demand_model(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Train the model on 70% of the reference period, score the whole period, and write a train vs. test report."""
    validation = validate_forest(
        read_hourly_readings(spark, data_dir), REFERENCE_PERIOD, report_path
    )
    return validation.predictions.withColumnRenamed("period", "side")


def train_demand_model(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Train the model on the reference period, score that period and the next month, and write a report on both."""
    return train_forest(
        read_hourly_readings(spark, data_dir),
        REFERENCE_PERIOD,
        CURRENT_PERIOD,
        report_path,
    ).predictions


def demand_reports_from_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate both model reports from hourly text files: train vs. test, and reference period vs. next month."""
    readings = read_hourly_files(spark, export_hourly_files(spark, data_dir))
    return write_forest_reports(
        readings,
        REFERENCE_PERIOD,
        CURRENT_PERIOD,
        create_scratch_folder(spark, "reports"),
    )


def train_and_monitor_demand(
    spark: SparkSession,
    data_dir: str,
    log_folder: str | None = None,
    test: str | None = None,
    threshold: float = MONITOR_THRESHOLD,
) -> DataFrame:
    """Train the model, then compute and log error and drift metrics per batch. Metrics are null for empty batches."""
    batches = read_monitoring_batches(spark, data_dir)
    readings = read_hourly_readings(spark, data_dir).where(
        REFERENCE_PERIOD.holds() | batches.may_hold()
    )
    forecasts = store(
        fit_and_forecast(readings, REFERENCE_PERIOD).select(
            "dteday", *get_monitored_columns(LOGGED_FORECAST)
        )
    )
    test = test or register_anderson_darling()
    results = evaluate_batches(
        forecasts,
        LOGGED_FORECAST,
        batches,
        REFERENCE_PERIOD,
        test,
        threshold,
        strict="score < 0.05",
    )
    drift_shares = {
        name: expr(f"if(n_rows > 0, {name}, NULL)")
        for name in ("drift_share", "strict_share")
    }
    return log_batches(
        results.withColumns(drift_shares),
        RunLog(spark, log_folder or create_scratch_folder(spark, "log")),
    )


def monitor_logged_forecasts(
    spark: SparkSession,
    data_dir: str,
    log_folder: str | None = None,
    threshold: float = MONITOR_THRESHOLD,
) -> DataFrame:
    """Compute and log error and drift metrics per batch for previously logged forecasts."""
    readings = read_hourly_readings(spark, data_dir)
    batches = read_monitoring_batches(spark, data_dir)
    test = register_anderson_darling()
    results = evaluate_batches(
        readings,
        LOGGED_FORECAST,
        batches,
        REFERENCE_PERIOD,
        test,
        threshold,
        EXCEEDS_ANDERSON_CRITICAL,
    )
    return log_batches(
        results, RunLog(spark, log_folder or create_scratch_folder(spark, "log"))
    ).drop("n_rows")


def full_quality_and_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full quality and drift report for logged forecasts, comparing each batch with the reference period."""
    batches = read_monitoring_batches(spark, data_dir)
    return build_report(
        read_hourly_readings(spark, data_dir),
        LOGGED_FORECAST,
        batches,
        REFERENCE_PERIOD,
    )
