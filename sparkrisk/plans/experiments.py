"""Reports on experiment tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import experiments
from sparkrisk.sources.tables import read_table


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its regularization parameters and latest training metrics."""
    runs_df, metrics_df = _log(spark, data_dir)
    return experiments.build_run_overview(
        runs_df,
        metrics_df,
        ["reg_param", "elastic_net"],
        ["train_accuracy", "train_roc_auc"],
    )


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's values per run, numbered in logging order."""
    history_df = experiments.add_metric_positions(
        read_table(spark, data_dir, "run_metrics")
    )
    return history_df.select(
        "run_id", "metric_key", "position", "metric_value", "metric_step", "logged_at"
    )


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest mean ROC AUC in each experiment."""
    return experiments.select_best_runs(
        experiments.get_scored_runs(*_log(spark, data_dir)), ["experiment_id"]
    ).selectExpr(
        "experiment_id",
        "n_runs",
        "best.run_id",
        "best.scores.n AS n_scores",
        "best.scores.mean AS auc_mean",
        "round(sqrt(try_divide(best.scores.squares, best.scores.n - 1)), 9) AS auc_std",
    )


def t_test_against_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run differs significantly from the best run of its experiment."""
    return experiments.compare_with_best(
        experiments.get_scored_runs(*_log(spark, data_dir))
    ).selectExpr(
        "run_id",
        "experiment_id",
        "best.run_id AS best_run_id",
        "dof",
        "round(t_statistic, 6) AS t_statistic",
        "round(p_value, 6) AS p_value",
        "significant",
    )


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rule, comparing each run with the best run that started before it."""
    return experiments.replay_promotions(
        experiments.get_scored_runs(*_log(spark, data_dir))
    ).selectExpr(
        "run_id",
        "experiment_id",
        "scores.mean AS auc_mean",
        "best.run_id AS best_run_id",
        "round(p_value, 6) AS p_value",
        "significant",
        "promoted",
    )


def _log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "run_metrics"
    )
