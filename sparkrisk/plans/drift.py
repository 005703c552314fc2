"""Drift detection for the rental series and transactions, and training-serving skew."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sparkrisk.frames import create_local_dataframe
from sparkrisk.functions.distributions import ANDERSON_CRITICAL_VALUES
from sparkrisk.jobs.monitoring import (
    LOGGED_FORECAST,
    get_monitored_columns,
    register_anderson_darling,
)
from sparkrisk.operators import drift
from sparkrisk.operators.demand_model import CATEGORICAL_FEATURES
from sparkrisk.operators.drift_tests import CATEGORICAL, SCALED_KS_STATISTIC
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.periods import (
    CURRENT,
    REFERENCE,
    Comparison,
    Period,
    label_periods,
)
from sparkrisk.operators.risk import FRAUD_PERCENT_COLUMN, with_in_sample_features
from sparkrisk.operators.service import parse_valid_requests
from sparkrisk.operators.sketches import (
    largest_gap,
    quantile_sketch_sql,
    aggregate_sketches,
)
from sparkrisk.plans.inputs import (
    REFERENCE_PERIOD,
    read_monitoring_batches,
    read_hourly_readings,
    read_request_log,
    read_valid_transactions,
)

# The week when forecast quality degraded, and the columns monitored to find the cause.
DRIFT_PERIOD = Period(date(2011, 2, 14), date(2011, 2, 21))
MONITORED_COLUMNS = get_monitored_columns(LOGGED_FORECAST)

# Baseline period for card transaction drift.
FIRST_WEEK = Period(date(2024, 3, 1), date(2024, 3, 7))

# Drift predicates at the 5% significance level, using tabulated critical values.
EXCEEDS_ANDERSON_CRITICAL = (
    f"coalesce(statistic > {ANDERSON_CRITICAL_VALUES[0.05]}D, false)"
)
EXCEEDS_KS_CRITICAL = f"coalesce({SCALED_KS_STATISTIC} > 1.3581D, false)"

# The monitors' legacy p-value threshold. It flags every testable column; use the strict results instead.
MONITOR_THRESHOLD = 0.9

_SAMPLE_SIZE_COLUMNS = ("column_name", "n_reference", "n_current")
_SKETCH_POINTS = 400


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column and dataset-level drift, selecting each test by sample size and column type."""
    results_df = drift.check_drift_by_size(
        read_hourly_readings(spark, data_dir),
        _drift_week_comparison(),
        MONITORED_COLUMNS,
    ).where("tested")
    columns_expr = "collect_list(struct(column_name, test_name, round(score, 6) AS score, drifted))"
    summary_df = drift.summarize_dataset_drift(results_df, columns=columns_expr)
    return summary_df.selectExpr("inline(columns)", "drift_share", "dataset_drift")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each monitored column."""
    results_df = _check_numeric_drift(spark, data_dir, "ks")
    return results_df.selectExpr(
        *_SAMPLE_SIZE_COLUMNS, "statistic", "round(score, 6) AS p_value", "drifted"
    )


def drift_anderson(
    spark: SparkSession,
    data_dir: str,
    test: str | None = None,
    threshold: float = MONITOR_THRESHOLD,
) -> DataFrame:
    """Run a registered drift test (Anderson-Darling by default) on each monitored column."""
    results_df = _check_numeric_drift(
        spark, data_dir, test or register_anderson_darling(), threshold
    )
    strict_expr = f"{EXCEEDS_ANDERSON_CRITICAL} AS drifted_strict"
    return results_df.selectExpr(
        *_SAMPLE_SIZE_COLUMNS, "statistic", "score AS p_value", "drifted", strict_expr
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored column's Wasserstein distance, raw and normalized by the reference standard deviation."""
    results_df = _check_numeric_drift(spark, data_dir, "wasserstein")
    return results_df.selectExpr(
        *_SAMPLE_SIZE_COLUMNS,
        "statistic AS distance",
        "score AS normed_distance",
        "drifted",
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each categorical feature."""
    return _check_categorical_drift(spark, data_dir, "chisquare").selectExpr(
        *_SAMPLE_SIZE_COLUMNS,
        "round(statistic, 6) AS statistic",
        "int(n_values - 1) AS dof",
        "round(score, 6) AS p_value",
        "drifted",
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's Jensen-Shannon distance, which stays meaningful for very large samples."""
    results_df = _check_categorical_drift(spark, data_dir, "jensenshannon")
    return results_df.selectExpr(
        *_SAMPLE_SIZE_COLUMNS, "round(score, 6) AS distance", "drifted"
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reference and current histograms for each monitored column, using shared bins."""
    readings_df = label_periods(
        read_hourly_readings(spark, data_dir), REFERENCE_PERIOD, DRIFT_PERIOD
    )
    return drift.pivot_bin_counts(drift.bin_counts(readings_df, MONITORED_COLUMNS))


def drift_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drifted columns per station and monitoring batch, relative to that station's reference data."""
    comparison = read_monitoring_batches(spark, data_dir).against(REFERENCE_PERIOD)
    group_keys = ["station_id"]
    results_df = drift.check_drift(
        read_hourly_readings(spark, data_dir),
        comparison,
        MONITORED_COLUMNS,
        "ks",
        keys=group_keys,
    )
    return drift.summarize_dataset_drift(
        results_df.where("n_current > 0").withColumn(
            "drifted", expr(EXCEEDS_KS_CRITICAL)
        ),
        group_keys,
    )


def transaction_drift_daily_approx(
    spark: SparkSession, data_dir: str, baseline: Period = FIRST_WEEK
) -> DataFrame:
    """Approximate the KS statistics of transaction amount and hour between the baseline and each later day.

    Each day is aggregated map-side into a quantile sketch, which avoids a sort and minimizes the shuffle.
    """
    transactions_df = read_valid_transactions(spark, data_dir).selectExpr(
        "date(tx_datetime) AS tx_date", "tx_amount", "double(hour(tx_datetime)) AS hour"
    )

    def build_sketches(
        df: DataFrame, group_keys: list[str], period_label: str
    ) -> DataFrame:
        sketch_exprs = {
            name: quantile_sketch_sql(name, _SKETCH_POINTS)
            for name in ("tx_amount", "hour")
        }
        sketches_df = aggregate_sketches(
            df, group_keys, **{f"n_{period_label}": "count(1)"}, **sketch_exprs
        )
        return sketches_df.unpivot(
            [*group_keys, f"n_{period_label}"], None, "column_name", period_label
        )

    reference_df = build_sketches(
        transactions_df.where(baseline.holds("tx_date")), [], REFERENCE
    )
    current_df = build_sketches(
        transactions_df.where(col("tx_date") > baseline.last_day), ["tx_date"], CURRENT
    )
    return largest_gap(
        lookup_join(current_df, reference_df, ["column_name"]),
        ["tx_date", *_SAMPLE_SIZE_COLUMNS],
        REFERENCE,
        CURRENT,
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature distributions between the training data and serving requests."""
    features = {
        "hour": "hour_tx_datetime",
        "amount": "tx_amount",
        "percent": FRAUD_PERCENT_COLUMN,
    }
    feature_exprs = [f"double({column}) AS {name}" for name, column in features.items()]
    training_df = with_in_sample_features(
        read_valid_transactions(spark, data_dir)
    ).selectExpr("false AS is_served", *feature_exprs)
    serving_df = parse_valid_requests(read_request_log(spark, data_dir)).selectExpr(
        "true AS is_served", *feature_exprs
    )
    comparison = Comparison.of_two(~col("is_served"), col("is_served"))
    results_df = drift.check_drift(
        training_df.union(serving_df), comparison, list(features), "ks"
    )
    feature_names_df = create_local_dataframe(
        spark, [(name,) for name in features], "column_name string"
    )
    return feature_names_df.join(results_df, "column_name", "left").selectExpr(
        "column_name AS feature",
        "coalesce(n_reference, 0) AS n_training",
        "coalesce(n_current, 0) AS n_serving",
        "mean_reference AS mean_training",
        "mean_current AS mean_serving",
        "statistic AS ks_statistic",
    )


def _drift_week_comparison() -> Comparison:
    return Comparison.of_two(REFERENCE_PERIOD.holds(), DRIFT_PERIOD.holds())


def _check_numeric_drift(
    spark: SparkSession, data_dir: str, test: str, threshold: float | None = None
) -> DataFrame:
    results_df = drift.check_drift(
        read_hourly_readings(spark, data_dir),
        _drift_week_comparison(),
        MONITORED_COLUMNS,
        test,
        threshold,
    )
    return results_df.where("tested")


def _check_categorical_drift(
    spark: SparkSession, data_dir: str, test: str
) -> DataFrame:
    results_df = drift.check_drift(
        read_hourly_readings(spark, data_dir),
        _drift_week_comparison(),
        CATEGORICAL_FEATURES,
        test,
        kind=CATEGORICAL,
    )
    return results_df.where("tested")
