"""Regression metrics for evaluating forecasts, computed per group of keys from the output of ``forecast_errors``."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sparkrisk.functions.numeric import double, equal_width_bin, integers, is_finite
from sparkrisk.operators.joins import with_global_aggregates, lookup_join
from sparkrisk.operators.ordered import (
    with_bucket_index,
    group_sum,
    max_before,
    running_sum,
    with_running_aggregates,
)
from sparkrisk.operators.rows import nullify_non_finite
from sparkrisk.operators.sketches import (
    RANK_ERROR_MARGIN,
    approx_quantiles_sql,
    aggregate_sketches,
)

BINS = 20
ALL_PERCENTILES = range(1, 100)

# Errors at or below the lower percentile are large underestimates; those at or above the upper are overestimates.
TAIL_PERCENTILES = (5, 95)
ERROR_GROUPS = ("under", "majority", "over")

_ABS_PERCENT_ERROR = "100 * abs(try_divide(error, actual))"

# A metric is null if there are too few rows to compute it or its denominator is zero.
METRIC_EXPRESSIONS = {
    "n_rows": "count(1)",
    "me": "avg(error)",
    "mae": "avg(abs(error))",
    "mape": f"avg({_ABS_PERCENT_ERROR})",
    "rmse": "sqrt(avg(error * error))",
    "r2": "1 - try_divide(avg(error * error), var_pop(actual))",
    "max_abs_error": "max(abs(error))",
    "error_std": "stddev_samp(error)",
    "abs_error_std": "stddev_samp(abs(error))",
    "ape_std": f"stddev_samp({_ABS_PERCENT_ERROR})",
    "mean_actual": "avg(actual)",
    "mean_forecast": "avg(predicted)",
    "mean_error": "avg(error)",
    "min_error": "min(error)",
    "max_error": "max(error)",
}
QUALITY_METRICS = (
    "n_rows",
    "me",
    "mae",
    "mape",
    "rmse",
    "r2",
    "max_abs_error",
    "error_std",
    "abs_error_std",
    "ape_std",
)
TIME_SERIES_METRICS = (
    "n_rows",
    "mean_actual",
    "mean_forecast",
    "mean_error",
    "error_std",
    "mape",
)
ERROR_GROUP_METRICS = ("n_rows", "mean_error", "error_std", "min_error", "max_error")

# Aggregates that define the bin ranges of ``histogram`` and ``scatter_grid``. Passing them precomputed saves a scan.
ERROR_BOUNDS = {"low": "min(error)", "high": "max(error)"}
GRID_BOUNDS = {
    "grid_low": "min(least(actual, predicted))",
    "grid_high": "max(greatest(actual, predicted))",
}


def forecast_errors(df: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Keep rows where both columns are finite, and add ``actual``, ``predicted`` and ``error`` (predicted - actual)."""
    return df.where(
        f"{is_finite(actual_col)} AND {is_finite(predicted_col)}"
    ).withColumns(
        {
            "actual": expr(f"double({actual_col})"),
            "predicted": expr(f"double({predicted_col})"),
            "error": expr(f"double({predicted_col}) - double({actual_col})"),
        }
    )


def aggregate_metrics(
    errors_df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Compute the named ``METRIC_EXPRESSIONS`` per key in a single aggregation. Supports streaming DataFrames."""
    return errors_df.groupBy(*keys).agg(
        *(expr(f"{METRIC_EXPRESSIONS[name]} AS {name}") for name in metrics)
    )


def histogram(
    errors_df: DataFrame,
    keys: Sequence[str],
    bins: int = BINS,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width error histogram per key, including empty bins. All keys share the same bin edges."""
    with_bounds_df = with_global_aggregates(
        errors_df.select(*keys, "error"), bounds, **ERROR_BOUNDS
    )
    group_cols = [*keys, "low", "high"]
    counts_df = with_bounds_df.groupBy(
        *group_cols, expr(equal_width_bin("error", "low", "high", bins)).alias("bin")
    ).count()
    return (
        counts_df.groupBy(*group_cols)
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
            expr("sum(count) AS total"),
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_start",
            "coalesce(counts[bin], 0) AS n_rows",
            "coalesce(counts[bin], 0) / total AS share",
        )
    )


def scatter_grid(
    errors_df: DataFrame,
    keys: Sequence[str],
    bins: int = BINS,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted per key, omitting empty cells. All keys share one square grid."""
    with_bounds_df = with_global_aggregates(
        errors_df.select(*keys, "actual", "predicted"), bounds, **GRID_BOUNDS
    )
    binned_df = with_bounds_df.selectExpr(
        "*",
        f"{equal_width_bin('actual', 'grid_low', 'grid_high', bins)} AS actual_bin",
        f"{equal_width_bin('predicted', 'grid_low', 'grid_high', bins)} AS forecast_bin",
    )
    return aggregate_metrics(
        binned_df,
        [*keys, "actual_bin", "forecast_bin"],
        ["n_rows", "mean_actual", "mean_forecast"],
    )


def exact_percentiles(
    errors_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``error_quantile`` per key and ``pct``, linearly interpolated at position ``(n - 1) * pct / 100``.

    Spark's built-in exact percentile collects all of a group's values in one task. Here a sketch first brackets
    each percentile, and only the few errors within the brackets are shuffled and ranked. Keys must not be null.
    """
    aggregates = {
        "through": running_sum("n_rows"),
        "n": group_sum("n_rows"),
        "below": max_before("highest"),
    }
    ranked_df = with_running_aggregates(
        _group_errors_by_bracket(errors_df, keys, percentiles),
        keys,
        ["lowest"],
        aggregates,
    )
    # A percentile's rank, rounded up, either falls in a run of equal errors or is the first of its run.
    quantile_expr = """CASE
        WHEN rank = through - n_rows THEN if(fraction = 0, lowest, below + fraction * (lowest - below))
        WHEN lowest = highest THEN lowest
        ELSE raise_error('A quantile sketch missed its promised accuracy')
    END"""
    return (
        ranked_df.selectExpr("*", f"explode({integers(percentiles)}) AS pct")
        .selectExpr(
            "*",
            "((n - 1) * pct + 99) div 100 AS rank",
            "(n - 1) * pct % 100 / 100 AS fraction",
        )
        .where("rank >= through - n_rows AND rank < through")
        .selectExpr(*keys, "int(pct) AS pct", f"{quantile_expr} AS error_quantile")
    )


def _group_errors_by_bracket(
    errors_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Aggregate to one row per distinct error within a bracket, and one row per gap between brackets."""
    probabilities = [
        pct / 100 + sign * RANK_ERROR_MARGIN
        for pct in sorted(percentiles)
        for sign in (-1, 1)
    ]
    edges_expr = approx_quantiles_sql(
        "error", [min(max(p, 0), 1) for p in probabilities]
    )
    with_edges_df = lookup_join(
        errors_df.select(*keys, "error"),
        aggregate_sketches(errors_df, keys, edges=edges_expr),
        keys,
    )
    bucketed_df = with_bucket_index(
        with_edges_df, "error", col("edges"), len(probabilities), "passed"
    )
    bracketed_error = expr(
        "if(passed % 2 = 1 OR error = get(edges, passed), error, NULL) AS bracketed"
    )
    return bucketed_df.groupBy(*keys, "passed", bracketed_error).agg(
        expr("count(1) AS n_rows"),
        expr("min(error) AS lowest"),
        expr("max(error) AS highest"),
    )


def approximate_percentiles(
    errors_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate ``error_quantile`` per key and ``pct`` from a sketch, without sorting. ``n_rows`` is exact."""
    quantiles_expr = approx_quantiles_sql("error", [pct / 100 for pct in percentiles])
    return (
        aggregate_sketches(errors_df, keys, n_rows="count(1)", found=quantiles_expr)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (position, pct)",
        )
        .selectExpr(*keys, "pct", "n_rows", "found[position] AS error_quantile")
    )


def normal_qq_points(percentiles_df: DataFrame) -> DataFrame:
    """Pair the output of ``exact_percentiles`` with standard normal quantiles for a Q-Q plot."""
    normal_quantiles = ", ".join(
        double(round(NormalDist().inv_cdf(pct / 100), 6)) for pct in ALL_PERCENTILES
    )
    return percentiles_df.withColumns(
        {
            "error_quantile": F.round("error_quantile", 6),
            "normal_quantile": expr(f"element_at(array({normal_quantiles}), pct)"),
        }
    )


def with_error_group(
    errors_df: DataFrame, keys: Sequence[str], percentiles_df: DataFrame | None = None
) -> DataFrame:
    """Add ``error_group``. Optionally pass precomputed ``exact_percentiles`` that include ``TAIL_PERCENTILES``."""
    percentiles_df = (
        exact_percentiles(errors_df, keys, TAIL_PERCENTILES)
        if percentiles_df is None
        else percentiles_df
    )
    thresholds_df = (
        percentiles_df.where(col("pct").isin(*TAIL_PERCENTILES))
        .groupBy(*keys)
        .agg(expr("min(error_quantile) AS _low"), expr("max(error_quantile) AS _high"))
    )
    group_expr = "CASE WHEN error <= _low THEN 'under' WHEN error >= _high THEN 'over' ELSE 'majority' END"
    return (
        lookup_join(errors_df, thresholds_df, keys)
        .selectExpr("*", f"{group_expr} AS error_group")
        .drop("_low", "_high")
    )


def bias_table(
    labeled_df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Summarize the finite values in each ``error_group``, per key and ``feature``.

    Numeric features use the mean. Categorical features use the mode, with ties resolved to the smallest value.
    The input is first aggregated to one row per combination of categories. After that, a numeric feature is
    treated as having a single category.
    """
    group_cols = [*keys, "error_group"]
    features = [*numeric_cols, *categorical_cols]

    def build_feature_stats(name: str) -> Column:
        category = name if name in categorical_cols else "double(NULL)"
        return expr(
            f"struct({category} AS category, count({name}) AS n, sum({name}) AS total) AS _{name}"
        )

    category_stats_df = (
        nullify_non_finite(labeled_df, features)
        .groupBy(*group_cols, *categorical_cols)
        .agg(*map(build_feature_stats, features))
        .selectExpr(*group_cols, *(f"_{name} AS {name}" for name in features))
        .unpivot(group_cols, None, "feature", "tally")
        .selectExpr(*group_cols, "feature", "tally.*")
        .groupBy(*group_cols, "feature", "category")
        .agg(
            expr(
                "struct(sum(n), -category, coalesce(category, try_divide(sum(total), sum(n))) AS typical) AS vote"
            )
        )
    )
    return category_stats_df.groupBy(*keys, "feature").agg(
        *(
            expr(f"max(if(error_group = '{name}', vote, NULL)).typical AS {name}_value")
            for name in ERROR_GROUPS
        )
    )
