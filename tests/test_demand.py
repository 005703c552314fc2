"""Tests for the random forest demand model, error percentiles, batch monitoring and the full report."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from sparkrisk.functions.draws import uniform
from sparkrisk.operators.demand_model import (
    ForestSettings,
    filter_complete_readings,
    fit_forest,
    predict,
)
from sparkrisk.operators.regression import exact_percentiles
from sparkrisk.operators.sketches import ACCURACY
from sparkrisk.plans import demand, quality, quality_sql
from sparkrisk.plans.inputs import read_hourly_readings
from sparkrisk.sources.run_log import RunLog
from tests.compare import assert_same_rows, count_scans, query_duckdb, to_sorted_rows
from tests.odd_tables import NAN, write_tables

WEEKS = [
    (1, datetime(2011, 1, 29), datetime(2011, 2, 7, 23)),
    (2, datetime(2011, 2, 7), datetime(2011, 2, 21, 23)),
    (3, datetime(2012, 1, 1), datetime(2012, 1, 2)),
]

# Maps each section to its standalone report query and its number of key columns, excluding the period.
SECTIONS = {
    "regression_quality": (quality_sql.PERIOD_QUALITY, 0),
    "error_over_time": (quality_sql.HOURLY_ERRORS, 1),
    "error_histogram": (quality_sql.ERROR_HISTOGRAM, 1),
    "error_normality": (quality_sql.ERROR_PERCENTILES, 1),
    "error_groups": (quality_sql.ERROR_GROUPS, 1),
    "error_bias_table": (quality_sql.ERROR_BIAS, 1),
    "predicted_vs_actual": (quality_sql.SCATTER_GRID, 2),
}


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Generate demand driven by hour and temperature, which rises in mid-February. Every 50th reading is incomplete."""
    rng, rows = Random(4), []
    for reading_id in range(59 * 24):
        day = date(2011, 1, 1) + timedelta(days=reading_id // 24)
        hour = reading_id % 24
        temperature = rng.uniform(0, 0.7) + 0.3 * (day >= date(2011, 2, 14))
        rental_count = round(
            40 * (7 <= hour <= 19) + 30 * temperature + rng.uniform(0, 5)
        )
        calendar = (1, day.month, day.isoweekday() % 7, 0, int(day.weekday() < 5), 1)
        weather = (
            temperature,
            temperature,
            rng.choice([None, NAN]) if reading_id % 50 == 0 else 0.5,
            0.1,
        )
        rows.append(
            (
                reading_id,
                1,
                day,
                hour,
                *calendar,
                *weather,
                rental_count,
                rental_count + rng.gauss(0, 3),
            )
        )
    return rows


@pytest.fixture(scope="module")
def rentals(spark, tmp_path_factory, series) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rentals"), rental_hours=series, monitor_batches=WEEKS
    )


def collect_section_metrics(
    data_dir: str, separator: str, default_subject: str | None
) -> dict[tuple, float]:
    """Return all metrics from the standalone reports, keyed by period, section, subject and metric."""
    metrics = {}
    for section, (sql, n_keys) in SECTIONS.items():
        for row in query_duckdb(data_dir, sql).to_pylist():
            period, *subject = list(row.values())[: n_keys + 1]
            for metric, value in list(row.items())[n_keys + 1 :]:
                metrics[
                    period,
                    section,
                    separator.join(map(str, subject)) or default_subject,
                    metric,
                ] = value
    return metrics


def rmse(predictions: pd.DataFrame) -> float:
    return math.sqrt(((predictions.prediction - predictions.cnt) ** 2).mean())


class TestForest:
    def test_validation_has_low_holdout_error_and_writes_report(
        self, spark, tmp_path, rentals
    ):
        predictions = demand.validate_demand_model(
            spark, rentals, str(tmp_path / "report")
        ).toPandas()
        splits = dict(list(predictions.groupby("side")))
        assert sorted(predictions.reading_id) == [
            reading_id for reading_id in range(28 * 24) if reading_id % 50
        ]
        assert len(splits["test"]) == pytest.approx(
            0.3 * len(predictions), abs=4 * math.sqrt(0.21 * len(predictions))
        )
        assert rmse(splits["test"]) < 0.2 * splits["test"].cnt.std()
        assert predictions.prediction.between(
            splits["train"].cnt.min(), splits["train"].cnt.max()
        ).all()
        report = spark.read.parquet(str(tmp_path / "report"))
        reported_rmse = dict(
            report.where("metric = 'rmse'").select("period", "value").collect()
        )
        assert reported_rmse == pytest.approx(
            {name: rmse(split) for name, split in splits.items()}
        )
        assert report.select("period", "section").distinct().count() == 2 * (
            len(SECTIONS) + 1
        )

    def test_model_is_independent_of_shuffle_partition_count(
        self, spark, rentals, setting
    ):
        readings = filter_complete_readings(read_hourly_readings(spark, rentals))
        train_df = readings.selectExpr(
            "* EXCEPT (reading_id)",
            "explode(sequence(reading_id, 30000, 1500)) AS reading_id",
        )
        predictions = []
        for n_partitions in (2, 8):
            setting("spark.sql.shuffle.partitions", n_partitions)
            predictions.append(
                to_sorted_rows(
                    predict(
                        readings,
                        fit_forest(train_df, ForestSettings(trees=3, max_depth=3)),
                    )
                )
            )
        assert predictions[0] == predictions[1]

    def test_text_file_reports_are_consistent_with_their_predictions(
        self, spark, tmp_path, rentals, series
    ):
        rows = demand.demand_reports_from_hourly_files(spark, rentals).collect()
        assert len({row[:5] for row in rows}) == len(rows)
        assert {row.period for row in rows if row.report == "validation"} == {
            "train",
            "test",
        }
        report = {row[1:5]: row.value for row in rows if row.report == "production"}
        forecasts = {
            int(key[2]): report.pop(key)
            for key in list(report)
            if key[1] == "predictions"
        }
        data_dir = write_tables(
            tmp_path,
            rental_hours=[(*row[:-1], forecasts.get(row[0])) for row in series],
        )
        assert report == pytest.approx(collect_section_metrics(data_dir, ",", "all"))

    def test_training_uses_only_reference_period_features_and_targets(
        self, spark, tmp_path, rentals, series
    ):
        predictions = demand.train_demand_model(spark, rentals)
        current = predictions.where("period = 'current'").toPandas()
        assert rmse(current) < 0.25 * current.cnt.std()

        modified_rows = [
            (row[0], 9, *row[2:14], row[14] if row[0] < 28 * 24 else 0, None)
            for row in reversed(series)
        ]
        retrained_predictions = demand.train_demand_model(
            spark, write_tables(tmp_path, rental_hours=modified_rows)
        )
        assert_same_rows(retrained_predictions.drop("cnt"), predictions.drop("cnt"))

    def test_training_on_empty_input_raises(self, spark, empty):
        with pytest.raises(ValueError, match="no complete readings"):
            demand.train_demand_model(spark, empty)


class TestMonitoring:
    def test_evaluates_model_and_logs_run_per_batch(self, spark, tmp_path, rentals):
        results = to_sorted_rows(
            demand.train_and_monitor_demand(spark, rentals, str(tmp_path))
        )
        predictions = demand.train_demand_model(spark, rentals).toPandas()
        timestamps = datetime(2011, 1, 1) + pd.to_timedelta(
            predictions.reading_id, unit="h"
        )
        for (_, begin, end), result in zip(WEEKS[:2], results):
            errors = (predictions.prediction - predictions.cnt)[
                timestamps.between(begin, end)
            ]
            # Humidity and wind are constant, so only seven of the nine columns can be tested for drift.
            assert result[1:5] == pytest.approx(
                (len(errors), errors.mean(), errors.abs().mean(), 7 / 9), abs=0.00051
            )
        assert results[0][5] < results[1][5]
        assert results[2] == (3, 0, None, None, None, None)

        log = RunLog(spark, str(tmp_path))
        run_ids = {tuple(run.params): run.run_id for run in log.runs().collect()}
        for (_, begin, end), result in zip(WEEKS, results):
            logged = log.metrics().where(
                col("run_id") == run_ids[("begin", str(begin)), ("end", str(end))]
            )
            expected = (
                dict(zip(["me", "mae", "drift_share"], result[2:5]))
                if result[1]
                else {}
            )
            assert (
                dict(logged.select("metric_key", "metric_value").collect()) == expected
            )

    def test_scan_count_is_independent_of_batch_count(
        self, spark, tmp_path, series, plans
    ):
        hours = [
            datetime(2011, 1, 29) + timedelta(hours=offset) for offset in range(10_001)
        ]
        results, scan_counts = [], []
        for n_batches in (3, len(hours)):
            batches = [
                (batch_id, hour, hour)
                for batch_id, hour in enumerate(hours[:n_batches])
            ]
            data_dir = write_tables(
                tmp_path / str(n_batches),
                rental_hours=series[668:680],
                monitor_batches=batches,
            )
            plans.clear()
            results.append(
                to_sorted_rows(demand.monitor_logged_forecasts(spark, data_dir))
            )
            scan_counts.append(count_scans(plans, "rental_hours"))
        assert (len(results[1]), results[1][:3], scan_counts) == (
            len(hours),
            results[0],
            [3, 3],
        )

    def test_full_report_has_all_sections_per_batch(self, spark, tiny, plans):
        report = demand.full_quality_and_drift_report(spark, tiny).toPandas()
        assert count_scans(plans, "rental_hours") == 2
        assert not report.duplicated(
            ["batch_id", "period", "section", "subject", "metric"]
        ).any()
        assert report.groupby("batch_id").section.nunique().tolist() == [10, 10, 10]
        quality_rows = report[
            (report.section == "quality") & (report.period == "current")
        ]
        actual = quality_rows.pivot(index="batch_id", columns="metric", values="value")
        expected = (
            query_duckdb(tiny, quality_sql.BATCH_QUALITY)
            .to_pandas()
            .set_index("batch_id")
            .sort_index()
        )
        assert actual[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())

    def test_batch_report_matches_standalone_reports_for_same_dates(
        self, spark, tmp_path, odd_rows
    ):
        valid_hour_rows = [row for row in odd_rows["rental_hours"] if 0 <= row[3] < 24]
        batches = [(1, datetime(2011, 1, 29), datetime(2011, 2, 28, 23))]
        data_dir = write_tables(
            tmp_path, rental_hours=valid_hour_rows, monitor_batches=batches
        )
        report = {
            row[1:5]: row.value
            for row in demand.full_quality_and_drift_report(spark, data_dir).collect()
        }
        section_aliases = {
            "regression_quality": "quality",
            "error_bias_table": "error_bias",
        }
        for (period, section, *rest), value in collect_section_metrics(
            data_dir, ":", None
        ).items():
            assert report[
                period, section_aliases.get(section, section), *rest
            ] == pytest.approx(value)
        assert report[None, "column_drift", "mnth:chisquare", "drifted"] == 1
        assert report[None, "column_drift", "weekday:chisquare", "drifted"] == 0
        assert report[None, "dataset_drift", None, "n_tested"] == 12


class TestPercentiles:
    def test_exact_percentiles_match_numpy_for_groups_exceeding_sketch_capacity(
        self, spark
    ):
        error_expr = "CASE id % 3 WHEN 0 THEN tan(3 * u - 1.5) WHEN 1 THEN floor(7 * u) ELSE if(u < 0.4, 0, u) END"
        group_expr = "CASE WHEN id = 0 THEN 8 WHEN id < 3 THEN 9 ELSE id % 3 END"
        samples = spark.range(300_000).selectExpr(
            "id", f"{uniform(['id'], seed=1)} AS u"
        )
        errors = samples.selectExpr(f"{group_expr} AS k", f"{error_expr} AS error")
        expected = [
            (k, pct, pytest.approx(value, abs=1e-9))
            for k, group in errors.toArrow().to_pandas().groupby("k")
            for pct, value in enumerate(np.percentile(group.error, range(101)))
        ]
        assert to_sorted_rows(exact_percentiles(errors, ["k"], range(101))) == expected

    def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
        self, spark, data_dir
    ):
        sql = f"SELECT batch_id, forecast - cnt AS error FROM ({quality_sql.BATCH_READINGS}) WHERE isfinite(error)"
        errors = dict(
            list(query_duckdb(data_dir, sql).to_pandas().groupby("batch_id").error)
        )
        actual = to_sorted_rows(quality.batch_error_quantiles_approx(spark, data_dir))
        assert [row[:2] for row in actual] == [
            (batch, pct) for batch in errors for pct in (1, 5, 25, 50, 75, 95, 99)
        ]
        for batch_id, pct, n_rows, value in actual:
            min_rank = (errors[batch_id] < value).sum() + 1
            max_rank = (errors[batch_id] <= value).sum()
            tolerance = n_rows / ACCURACY + 1
            assert n_rows == len(errors[batch_id]) and min_rank <= max_rank
            assert min_rank - tolerance <= n_rows * pct / 100 <= max_rank + tolerance
