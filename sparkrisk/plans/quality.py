"""Load the hourly rental time series and evaluate the forecasts logged with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.jobs.monitoring import LOGGED_FORECAST
from sparkrisk.operators import regression
from sparkrisk.operators.demand_model import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
)
from sparkrisk.operators.ordered import running_sum, with_running_aggregates
from sparkrisk.operators.periods import label_periods, with_hour_ts
from sparkrisk.plans.inputs import (
    CURRENT_PERIOD,
    REFERENCE_PERIOD,
    export_hourly_files,
    read_monitoring_batches,
    read_hourly_readings,
)
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.sources.hourly_files import read_hourly_files
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.tables import stream_table
from sparkrisk.streaming.aggregates import track_batch_quality
from sparkrisk.streaming.runner import run_available


def load_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as text files (at least one per core), read them back, and add an hourly timestamp."""
    return with_hour_ts(read_hourly_files(spark, export_hourly_files(spark, data_dir)))


def batch_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each monitoring batch, numbered in chronological order."""
    value_columns = ["hour_ts", "station_id", TARGET, LOGGED_FORECAST]
    batched_df = read_monitoring_batches(spark, data_dir).assign(
        read_hourly_readings(spark, data_dir)
    )
    readings_df = batched_df.select("batch_id", "reading_id", *value_columns)
    numbered_df = with_running_aggregates(
        readings_df,
        ["batch_id"],
        ["hour_ts", "reading_id"],
        {"position": running_sum("1")},
    )
    return numbered_df.select("batch_id", "reading_id", "position", *value_columns)


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the reference and current periods."""
    return regression.aggregate_metrics(
        _compute_period_errors(spark, data_dir), ["period"]
    )


def station_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's error metrics per monitoring batch with its reference period metrics."""
    errors_df = _compute_errors(read_hourly_readings(spark, data_dir))
    batched_df = read_monitoring_batches(spark, data_dir).assign(errors_df)
    current_df = regression.aggregate_metrics(
        batched_df, ["batch_id", "station_id"], ["n_rows", "me", "mae", "rmse"]
    )
    reference_df = regression.aggregate_metrics(
        errors_df.where(REFERENCE_PERIOD.holds()),
        ["station_id"],
        ["n_rows", "me", "mae"],
    )
    reference_df = reference_df.toDF(
        "station_id", "reference_rows", "reference_me", "reference_mae"
    )
    joined_df = current_df.join(reference_df, "station_id", "left").fillna(
        {"reference_rows": 0}
    )
    return joined_df.select(*current_df.columns, *reference_df.columns[1:])


def error_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual demand, forecast, error and percentage error by hour across all stations."""
    errors_df = with_hour_ts(_compute_period_errors(spark, data_dir))
    return regression.aggregate_metrics(
        errors_df, ["period", "hour_ts"], regression.TIME_SERIES_METRICS
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error histograms for both periods using shared bins."""
    return regression.histogram(_compute_period_errors(spark, data_dir), ["period"])


def error_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q points from exact error percentiles; normally distributed errors lie on a line."""
    percentiles_df = regression.exact_percentiles(
        _compute_period_errors(spark, data_dir), ["period"], regression.ALL_PERCENTILES
    )
    return regression.normal_qq_points(percentiles_df)


def batch_error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error percentiles for each monitoring batch."""
    errors_df = read_monitoring_batches(spark, data_dir).assign(
        _compute_errors(read_hourly_readings(spark, data_dir))
    )
    return regression.approximate_percentiles(
        errors_df, ["batch_id"], [1, 5, 25, 50, 75, 95, 99]
    )


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-period error metrics for the largest underestimates, largest overestimates and remaining rows."""
    grouped_df = regression.with_error_group(
        _compute_period_errors(spark, data_dir), ["period"]
    )
    return regression.aggregate_metrics(
        grouped_df, ["period", "error_group"], regression.ERROR_GROUP_METRICS
    )


def error_bias_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature values associated with large underestimates and overestimates."""
    grouped_df = regression.with_error_group(
        _compute_period_errors(spark, data_dir), ["period"]
    )
    return regression.bias_table(
        grouped_df, ["period"], NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of forecast versus actual demand."""
    return regression.scatter_grid(_compute_period_errors(spark, data_dir), ["period"])


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each monitoring batch's error metrics from a stream of readings."""
    errors_df = _compute_errors(stream_table(spark, data_dir, "rental_hours"))
    batches = read_monitoring_batches(spark, data_dir)
    table = KeyedTable(spark, create_scratch_folder(spark, "quality"), ["batch_id"])
    run_available(
        track_batch_quality(errors_df, batches, table),
        create_scratch_folder(spark, "progress"),
    )
    return table.read()


def _compute_errors(rows: DataFrame) -> DataFrame:
    return regression.forecast_errors(rows, TARGET, LOGGED_FORECAST)


def _compute_period_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_errors(
        label_periods(
            read_hourly_readings(spark, data_dir), REFERENCE_PERIOD, CURRENT_PERIOD
        )
    )
