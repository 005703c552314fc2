"""Long-format metric reports for monitoring batches and the random forest demand model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparkrisk.frames import materialize_summary
from sparkrisk.jobs.monitoring import get_monitored_columns
from sparkrisk.operators import drift, regression
from sparkrisk.operators.demand_model import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    filter_complete_readings,
    fit_forest,
    predict,
)
from sparkrisk.operators.periods import (
    CURRENT,
    REFERENCE,
    Batches,
    Comparison,
    Period,
    label_periods,
    with_hour_ts,
)
from sparkrisk.operators.sampling import assign_split
from sparkrisk.scratch import checkpoint, store

VALIDATION_FRACTION = 0.3
VALIDATION_SEED = 0

_PERIOD_KEYS = ["period"]

# A result DataFrame and its key columns, excluding the period or batch key.
_Section = tuple[DataFrame, Sequence[str]]

# Section aliases used in the monitoring report.
_SECTION_SHORT_NAMES = {
    "regression_quality": "quality",
    "error_bias_table": "error_bias",
}


class ForestReport(NamedTuple):
    """Materialized predictions (``reading_id``, ``period``, target, ``prediction``) and their materialized report.

    The report has one row per metric value: ``period``, ``section``, ``subject``, ``metric``, ``value``. The subject
    holds the row's keys within its section, such as an hour or a bin, or ``all`` if the section has no keys.
    """

    predictions: DataFrame
    report: DataFrame


def validate_forest(
    readings: DataFrame, reference: Period, report_path: str | None = None
) -> ForestReport:
    """Fit the random forest on 70% of the reference period and report on the ``train`` and ``test`` splits."""
    reference_df = filter_complete_readings(readings).where(reference.holds())
    split_df = assign_split(
        reference_df, ["reading_id"], VALIDATION_FRACTION, VALIDATION_SEED
    ).withColumnRenamed("side", "period")
    return _fit_and_report(split_df, split_df.where("period = 'train'"), report_path)


def train_forest(
    readings: DataFrame,
    reference: Period,
    current: Period,
    report_path: str | None = None,
) -> ForestReport:
    """Fit the random forest on the full reference period and report on the reference and current periods."""
    complete_readings = filter_complete_readings(readings)
    return _fit_and_report(
        label_periods(complete_readings, reference, current),
        complete_readings.where(reference.holds()),
        report_path,
    )


def write_forest_reports(
    readings: DataFrame, reference: Period, current: Period, folder: str
) -> DataFrame:
    """Write the ``validation`` and ``production`` reports to a folder and return their union, labelled by ``report``."""
    input_df = filter_complete_readings(readings).where(
        reference.holds() | current.holds()
    )
    input_df = store(
        input_df.select(
            "reading_id", "dteday", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, TARGET
        )
    )
    validation = validate_forest(input_df, reference, f"{folder}/validation").report
    production = train_forest(
        input_df, reference, current, f"{folder}/production"
    ).report
    return validation.selectExpr("'validation' AS report", "*").union(
        production.selectExpr("'production'", "*")
    )


def build_report(
    readings: DataFrame,
    predicted: str,
    batches: Batches,
    reference: Period,
    test: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Build the monitoring report for the ``predicted`` column, comparing each batch with the reference period.

    There is one row per metric value: ``batch_id``, ``period``, ``section``, ``subject``, ``metric``, ``value``. The
    subject is the row's key within its section, such as an hour, a bin or a feature. Drift sections compare both
    periods, so their period is null; drift flags are encoded as 0 or 1.

    If ``test`` is given, it is applied to the monitored columns. Otherwise, categorical features are also included
    and a test is selected automatically for each column.
    """
    # Treat each batch as a separate period, so reference metrics are computed once and all periods share the same bins.
    columns = get_monitored_columns(predicted)
    reference_df = with_hour_ts(readings.where(reference.holds()))
    combined_df = batches.assign(readings).unionByName(
        reference_df, allowMissingColumns=True
    )
    period_expr = f"coalesce(string(batch_id), '{REFERENCE}') AS period"
    input_df = store(
        combined_df.selectExpr(
            "batch_id", period_expr, "hour_ts", *columns, *CATEGORICAL_FEATURES
        )
    )
    comparison = Comparison(col("batch_id").isNull(), batches)

    sections = {
        _SECTION_SHORT_NAMES.get(name, name): section
        for name, section in _build_quality_sections(input_df, predicted).items()
    }
    sections["column_histogram"] = drift.bin_counts(input_df, columns), [
        "column_name",
        "bin",
    ]
    metrics = checkpoint(_unpivot_sections("period", sections, ":"))
    reference_metrics = comparison.for_each_batch(
        metrics.where(col("period") == REFERENCE)
    )
    batch_metrics = metrics.where(col("period") != REFERENCE).selectExpr(
        "bigint(period) AS batch_id", f"'{CURRENT}' AS period", "* EXCEPT (period)"
    )

    if test is None:
        drift_results = drift.check_drift_by_size(
            input_df, comparison, columns, CATEGORICAL_FEATURES
        )
    else:
        drift_results = drift.check_drift(
            input_df, comparison, columns, test, threshold
        )
    return batch_metrics.unionByName(reference_metrics).unionByName(
        _build_drift_sections(drift_results), allowMissingColumns=True
    )


def _fit_and_report(
    df: DataFrame, train_df: DataFrame, report_path: str | None
) -> ForestReport:
    output_columns = ["reading_id", "period", TARGET, "prediction"]
    predictions = with_hour_ts(predict(df, fit_forest(train_df)))
    predictions = store(
        predictions.select(
            *output_columns, "hour_ts", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    sections = _build_quality_sections(predictions, "prediction")
    sections["predictions"] = predictions.select(
        "period", "reading_id", "prediction"
    ), ["reading_id"]
    report = _unpivot_sections("period", sections, ",").fillna({"subject": "all"})
    return ForestReport(predictions.select(output_columns), store(report, report_path))


def _build_quality_sections(df: DataFrame, predicted: str) -> dict[str, _Section]:
    """Build all forecast error sections from a materialized DataFrame, grouped by ``period``."""
    errors = regression.forecast_errors(df, TARGET, predicted)
    aggregates = regression.ERROR_BOUNDS | regression.GRID_BOUNDS
    bounds = materialize_summary(
        errors.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
    )
    percentiles = checkpoint(
        regression.exact_percentiles(errors, _PERIOD_KEYS, regression.ALL_PERCENTILES)
    )
    grouped = regression.with_error_group(errors, _PERIOD_KEYS, percentiles)
    group_metrics = regression.aggregate_metrics(
        grouped, [*_PERIOD_KEYS, "error_group"], regression.ERROR_GROUP_METRICS
    )
    bias = regression.bias_table(
        grouped, _PERIOD_KEYS, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    grid = regression.scatter_grid(errors, _PERIOD_KEYS, bounds=bounds)
    return {
        "regression_quality": (regression.aggregate_metrics(errors, _PERIOD_KEYS), []),
        "error_over_time": (
            regression.aggregate_metrics(
                errors, [*_PERIOD_KEYS, "hour_ts"], regression.TIME_SERIES_METRICS
            ),
            ["hour_ts"],
        ),
        "error_histogram": (
            regression.histogram(errors, _PERIOD_KEYS, bounds=bounds),
            ["bin"],
        ),
        "error_normality": (regression.normal_qq_points(percentiles), ["pct"]),
        "predicted_vs_actual": (grid, ["actual_bin", "forecast_bin"]),
        "error_groups": (group_metrics, ["error_group"]),
        "error_bias_table": (bias, ["feature"]),
    }


def _build_drift_sections(drift_results: DataFrame) -> DataFrame:
    output_columns = [
        "batch_id",
        "column_name",
        "test_name",
        "n_reference",
        "n_current",
        "score",
        "drifted",
    ]
    tested = checkpoint(drift_results.where("tested").select(*output_columns, "tested"))
    sections = {
        "column_drift": (tested.select(output_columns), ["column_name", "test_name"]),
        "dataset_drift": (
            drift.summarize_dataset_drift(tested).drop("drifted_columns"),
            [],
        ),
    }
    return _unpivot_sections("batch_id", sections, ":")


def _unpivot_sections(
    key: str, sections: Mapping[str, _Section], separator: str
) -> DataFrame:
    """Unpivot and union the sections. Section keys joined by ``separator`` form the subject; non-key columns are metrics."""

    def unpivot_section(
        section_name: str, df: DataFrame, subject_columns: Sequence[str]
    ) -> DataFrame:
        metric_columns = [
            name for name in df.columns if name not in (key, *subject_columns)
        ]
        stack_args = ", ".join(f"'{name}', double({name})" for name in metric_columns)
        return df.selectExpr(
            key,
            f"'{section_name}' AS section",
            (
                f"concat_ws('{separator}', {', '.join(subject_columns)}) AS subject"
                if subject_columns
                else "string(NULL) AS subject"
            ),
            f"stack({len(metric_columns)}, {stack_args}) AS (metric, value)",
        )

    return reduce(
        DataFrame.unionByName,
        (unpivot_section(name, *section) for name, section in sections.items()),
    )
