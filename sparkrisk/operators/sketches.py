"""Quantile sketches that summarize a distribution in a few hundred points when an exact sort is unnecessary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkrisk.functions.numeric import double
from sparkrisk.operators.rows import coalesce_for_merge

# The relative rank error of an approximate quantile is at most 1 / ACCURACY.
ACCURACY = 10_000

# Shifting a probability down or up by this margin gives a guaranteed lower or upper bound on the exact quantile.
RANK_ERROR_MARGIN = 3 / ACCURACY


def approx_quantiles_sql(expr: str, probabilities: Sequence[float]) -> str:
    """Build a SQL aggregate that returns an array of approximate quantiles, each an actual input value."""
    return f"percentile_approx({expr}, array({', '.join(map(double, probabilities))}), {ACCURACY})"


def quantile_sketch_sql(expr: str, n_points: int) -> str:
    """Build a SQL aggregate that returns an array of quantiles, each representing an equal fraction of the rows.

    The sketch's CDF is within ``0.5 / n_points + 1 / ACCURACY`` of the data's empirical CDF at every value.
    """
    return approx_quantiles_sql(expr, [(i + 0.5) / n_points for i in range(n_points)])


def aggregate_sketches(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates, including sketches, per key. A single reducer merges all partial sketches of a key."""
    return (
        coalesce_for_merge(rows)
        .groupBy(*keys)
        .agg(*(F.expr(sql).alias(name) for name, sql in aggregates.items()))
    )


def largest_gap(
    sketch_pairs: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``statistic`` of two equal-sized sketches per key; null if either is missing."""
    cdf_steps = f"""concat(
        transform({left}, value -> struct(value, 1 AS step)), transform({right}, value -> struct(value, -1 AS step))
    )"""
    points = sketch_pairs.selectExpr(
        *keys, f"size({left}) AS points", f"inline_outer({cdf_steps}) AS (value, step)"
    )
    # The default range frame includes ties, and each window partition holds at most two sketches.
    cdf_diff = F.abs(
        F.sum("step").over(Window.partitionBy(*keys).orderBy("value"))
    ) / col("points")
    return (
        points.withColumn("gap", cdf_diff)
        .groupBy(*keys)
        .agg(F.max("gap").alias("statistic"))
    )
