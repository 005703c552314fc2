"""Run comparison and promotion decisions based on bootstrap ROC AUC scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, struct, when

from sparkrisk.functions.distributions import student_t_p_value
from sparkrisk.functions.numeric import double, is_finite
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.ordered import max_before, running_sum, with_running_aggregates

SCORE_KEY = "roc_auc"
SIGNIFICANCE_LEVEL = 0.05

# The maximum of this struct identifies the best run. Means are rounded to nine decimals so that summation order
# doesn't affect the ranking, and the bitwise complement breaks ties in favour of the lower id.
_RANKING_STRUCT = (
    "struct(round(scores.mean, 9) AS rank, ~run_id AS seniority, run_id, scores)"
)


def score_summary(value: str) -> str:
    """Build a SQL aggregate of the non-null values: count ``n``, ``mean`` and sum of squared deviations ``squares``."""
    sum_of_squares = (
        f"if(min({value}) < max({value}), var_pop({value}) * count({value}), 0D)"
    )
    return f"struct(count({value}) AS n, avg({value}) AS mean, {sum_of_squares} AS squares)"


def summarize_run_scores(metrics: DataFrame) -> DataFrame:
    """Summarize the finite ROC AUC values per ``run_id`` as ``scores``, omitting runs that have none."""
    auc_df = metrics.where(
        f"metric_key = '{SCORE_KEY}' AND {is_finite('metric_value')}"
    )
    return auc_df.groupBy("run_id").agg(
        expr(f"{score_summary('metric_value')} AS scores")
    )


def get_scored_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner join runs to their score summaries, keeping the experiment id and start time."""
    return runs.select("run_id", "experiment_id", "started_at").join(
        summarize_run_scores(metrics), "run_id"
    )


def select_best_runs(scored_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_runs`` and the ``best`` run per key, as a struct with its ``run_id`` and ``scores``."""
    return scored_runs.groupBy(*keys).agg(
        expr("count(1) AS n_runs"), expr(f"max({_RANKING_STRUCT}) AS best")
    )


def t_test(
    pairs: DataFrame, candidate: str, baseline: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a two-sided, pooled-variance t-test on two ``score_summary`` columns.

    Adds ``dof``, ``t_statistic``, ``p_value``, ``significant`` and ``is_better`` (significant in favour of
    ``candidate``). If both samples have zero variance, the test is undefined and both flags are false.
    """
    pooled_variance = f"try_divide({candidate}.squares + {baseline}.squares, dof)"
    standard_error = f"sqrt({pooled_variance} * (try_divide(1, {candidate}.n) + try_divide(1, {baseline}.n)))"
    return (
        pairs.selectExpr("*", f"{candidate}.n + {baseline}.n - 2 AS dof")
        .selectExpr(
            "*",
            f"try_divide({candidate}.mean - {baseline}.mean, {standard_error}) AS t_statistic",
        )
        .selectExpr("*", f"{student_t_p_value('t_statistic', 'dof')} AS p_value")
        .selectExpr("*", f"coalesce(p_value < {double(alpha)}, false) AS significant")
        .selectExpr("*", "significant AND t_statistic > 0 AS is_better")
    )


def compare_with_best(scored_runs: DataFrame) -> DataFrame:
    """Compare each run with its experiment's ``best`` run using ``t_test``, excluding the best run itself."""
    pairs = lookup_join(
        scored_runs,
        select_best_runs(scored_runs, ["experiment_id"]),
        ["experiment_id"],
        "inner",
        traffic="n_runs",
    )
    return t_test(pairs.where("run_id != best.run_id"), "scores", "best.scores")


def decide_promotion(pairs: DataFrame) -> DataFrame:
    """Add ``promoted``: true if the run's ``scores`` are significantly better than ``best``, or ``best`` is null."""
    return t_test(pairs, "scores", "best.scores").selectExpr(
        "*", "best IS NULL OR is_better AS promoted"
    )


def replay_promotions(scored_runs: DataFrame) -> DataFrame:
    """Apply ``decide_promotion`` to each run, comparing it with the best earlier run in its experiment."""
    order_by = ["started_at", "run_id"]
    return decide_promotion(
        with_running_aggregates(
            scored_runs,
            ["experiment_id"],
            order_by,
            {"best": max_before(_RANKING_STRUCT)},
        )
    )


def add_metric_positions(metrics: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number per run and metric key, ordered by step, time and value."""
    order_by = ["metric_step", "logged_at", "metric_value"]
    return with_running_aggregates(
        metrics, ["run_id", "metric_key"], order_by, {"position": running_sum("1")}
    )


def param(key: str) -> Column:
    """Return the first value for ``key`` in a run's ``params``, or null if it is missing."""
    return get(F.filter("params", lambda entry: entry["param_key"] == key), 0)[
        "param_value"
    ]


def get_run_lifecycles(runs: DataFrame) -> DataFrame:
    """Return each run's status, timestamps and any ``error``, plus its input count and model unless it failed.

    ``model_id`` is the model that the run published or scored with, and ``model_run_id`` is the run that produced it.
    """
    published_id = param("published_model_id")
    result_exprs = {
        "n_input": param("n_input"),
        "model_id": coalesce(published_id, param("model_id")),
        "model_run_id": when(published_id.isNull(), param("model_run_id")).otherwise(
            col("run_id").cast("string")
        ),
    }
    not_failed = col("run_status") != "FAILED"
    result_cols = (
        when(not_failed, value.try_cast("long")).alias(name)
        for name, value in result_exprs.items()
    )
    return runs.select(
        "run_id",
        "run_status",
        "started_at",
        "ended_at",
        *result_cols,
        param("error").alias("error"),
    )


def build_run_overview(
    runs: DataFrame,
    metrics: DataFrame,
    param_keys: Sequence[str],
    metric_keys: Sequence[str],
) -> DataFrame:
    """Return one row per run, with a column for each requested parameter and each metric's latest finite value."""
    sort_key = when(
        expr(is_finite("metric_value")),
        struct("metric_step", "logged_at", "metric_value"),
    )
    latest_exprs = [
        F.max(when(col("metric_key") == key, sort_key))["metric_value"].alias(key)
        for key in metric_keys
    ]
    run_metrics = metrics.groupBy("run_id").agg(
        *latest_exprs, expr("count(1) AS n_metrics")
    )
    run_metadata = runs.select(
        "run_id",
        "experiment_id",
        "run_status",
        *(param(key).alias(key) for key in param_keys),
    )
    return run_metadata.join(run_metrics, "run_id", "left").fillna({"n_metrics": 0})
