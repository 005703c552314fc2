"""Drift detection between reference data and batches of current data, for many columns and keys at once."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from sparkrisk.functions.numeric import double, equal_width_bin, quoted
from sparkrisk.operators.drift_tests import (
    CHI_SQUARE,
    JENSEN_SHANNON,
    KOLMOGOROV_SMIRNOV,
    NUMERIC,
    WASSERSTEIN,
    DriftTest,
    get_registered_test,
)
from sparkrisk.operators.joins import with_global_aggregates
from sparkrisk.operators.ordered import (
    group_sum,
    max_before,
    running_sum,
    with_running_aggregates,
)
from sparkrisk.operators.periods import CURRENT, REFERENCE, Comparison
from sparkrisk.operators.rows import nullify_non_finite

# Thresholds for selecting a column's test, and the minimum fraction of drifted columns that counts as dataset drift.
MAX_DISCRETE_VALUES = 5
MAX_SMALL_SAMPLE = 1_000
DATASET_DRIFT_SHARE = 0.5

_log = logging.getLogger(__name__)


def check_drift(
    df: DataFrame,
    comparison: Comparison,
    columns: Sequence[str],
    test: str | DriftTest,
    threshold: float | None = None,
    kind: str = NUMERIC,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply one test, given as a ``DriftTest`` or a registered name, to the finite values of each column.

    Returns one row per non-empty ``batch_id``, key and ``column_name``, with each sample's size and mean, ``tested``,
    ``test_name``, ``statistic``, ``score``, ``drifted`` and the test's aggregates. A column with values in only one
    sample is skipped. Skipped columns and those with an undefined test result are not flagged as drifted.
    """
    drift_test = get_registered_test(test, kind) if isinstance(test, str) else test
    drift_test = (
        drift_test if threshold is None else replace(drift_test, threshold=threshold)
    )
    if drift_test.threshold > drift_test.highest_score:
        _log.warning(
            "The %s test never scores above %s, so a threshold of %s gives every column the same verdict",
            drift_test.name,
            drift_test.highest_score,
            drift_test.threshold,
        )
    stats = _aggregate_distributions(
        compute_distributions(df, comparison, columns, keys), keys, [drift_test]
    )
    return _apply_drift_tests(
        stats.withColumn("test_name", lit(drift_test.name)), [drift_test]
    )


def check_drift_by_size(
    df: DataFrame,
    comparison: Comparison,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Check drift like ``check_drift``, selecting each column's test by sample size, type and cardinality.

    A large sample makes any difference significant, so it is evaluated with a distance rather than a p-value.
    Low-cardinality numeric columns are treated as categorical.
    """
    tests = [KOLMOGOROV_SMIRNOV, WASSERSTEIN, CHI_SQUARE, JENSEN_SHANNON]
    is_discrete = (col("n_values") <= MAX_DISCRETE_VALUES) | col("column_name").isin(
        *categorical_cols
    )
    is_small_sample = col("n_reference") <= MAX_SMALL_SAMPLE
    test_name = (
        when(is_small_sample & is_discrete, CHI_SQUARE.name)
        .when(is_small_sample, KOLMOGOROV_SMIRNOV.name)
        .when(is_discrete, JENSEN_SHANNON.name)
        .otherwise(WASSERSTEIN.name)
    )
    stats = _aggregate_distributions(
        compute_distributions(df, comparison, [*numeric_cols, *categorical_cols], keys),
        keys,
        tests,
    )
    return _apply_drift_tests(stats.withColumn("test_name", test_name), tests)


def summarize_dataset_drift(
    drift_results: DataFrame, keys: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute ``n_tested``, ``drifted_columns``, ``drift_share``, ``dataset_drift`` and ``aggregates``.

    Returns one row per batch and key.
    """
    drifted_columns = (
        "array_join(sort_array(collect_list(if(drifted, column_name, NULL))), ',')"
    )
    return (
        drift_results.groupBy("batch_id", *keys)
        .agg(
            expr("int(count_if(tested)) AS n_tested"),
            expr(f"{drifted_columns} AS drifted_columns"),
            expr("try_divide(count_if(drifted), count_if(tested)) AS drift_share"),
            *(expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
        .selectExpr(
            "*",
            f"coalesce(drift_share >= {double(DATASET_DRIFT_SHARE)}, false) AS dataset_drift",
        )
    )


def compute_distributions(
    df: DataFrame,
    comparison: Comparison,
    columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build the distribution table described in ``drift_tests`` for each ``batch_id``, key and ``column_name``.

    The reference data is scanned and aggregated once. Only its distinct values are replicated for each batch.
    """

    def unpivot_values(sample: DataFrame, *id_cols: str) -> DataFrame:
        long_df = nullify_non_finite(sample, columns).unpivot(
            [*id_cols, *keys], list(map(quoted, columns)), "column_name", "value"
        )
        return long_df.where("value IS NOT NULL")

    group_keys = ["batch_id", *keys, "column_name"]
    reference_df = unpivot_values(df.where(comparison.reference)).selectExpr(
        "*", "1L AS count"
    )
    if len(comparison.batches) > 1:
        reference_df = reference_df.groupBy(*group_keys[1:], "value").count()
    counts = (
        comparison.for_each_batch(reference_df)
        .selectExpr(*group_keys, "value", "count AS in_reference", "0L AS in_current")
        .union(
            unpivot_values(comparison.current(df), "batch_id").selectExpr(
                *group_keys, "value", "0L", "1L"
            )
        )
        .groupBy(*group_keys, "value")
        .agg(
            expr("sum(in_reference) AS in_reference"),
            expr("sum(in_current) AS in_current"),
        )
    )
    aggregates = {
        "previous_value": max_before("value"),
        "reference_mean": group_sum("value * in_reference"),
    }
    for period in (REFERENCE, CURRENT):
        aggregates |= {
            f"{period}_through": running_sum(f"in_{period}"),
            f"n_{period}": group_sum(f"in_{period}"),
        }
    cumulative_df = with_running_aggregates(counts, group_keys, ["value"], aggregates)
    return cumulative_df.withColumn(
        "reference_mean", try_divide("reference_mean", "n_reference")
    )


def bin_counts(df: DataFrame, columns: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Count ``n_rows`` per ``column_name``, ``period`` and non-empty ``bin``. Periods share each column's bin edges."""
    values = nullify_non_finite(df.select("period", *columns), columns)
    bounds = {
        f"_{agg}_{i}": f"{agg}({quoted(name)})"
        for i, name in enumerate(columns)
        for agg in ("min", "max")
    }
    bin_exprs = [
        f"{equal_width_bin(quoted(name), f'_min_{i}', f'_max_{i}', n_bins)} AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return (
        with_global_aggregates(values, **bounds)
        .selectExpr("period", *bin_exprs)
        .unpivot("period", None, "column_name", "bin")
        .groupBy("column_name", "period", "bin")
        .agg(expr("count(1) AS n_rows"))
        .where("bin IS NOT NULL")
    )


def pivot_bin_counts(counts: DataFrame) -> DataFrame:
    """Pivot the output of ``bin_counts`` to one row per column and bin, with each period's count and share."""
    periods = (REFERENCE, CURRENT)
    pivoted_df = counts.groupBy("column_name", "bin").agg(
        *(
            expr(f"sum(if(period = '{period}', n_rows, 0)) AS n_{period}")
            for period in periods
        )
    )
    column_window = Window.partitionBy("column_name")
    return pivoted_df.withColumns(
        {
            f"{period}_share": try_divide(
                f"n_{period}", F.sum(f"n_{period}").over(column_window)
            )
            for period in periods
        }
    )


def _aggregate_distributions(
    distributions: DataFrame, keys: Sequence[str], tests: Sequence[DriftTest]
) -> DataFrame:
    """Reduce each distribution from ``compute_distributions`` to sample sizes, means and every test's aggregates."""
    aggregates = {name: sql for test in tests for name, sql in test.aggregates.items()}
    return (
        distributions.selectExpr("*", "n_reference > 0 AND n_current > 0 AS tested")
        .groupBy("batch_id", *keys, "column_name", "n_reference", "n_current", "tested")
        .agg(
            expr("count(1) AS n_values"),
            *(
                expr(
                    f"try_divide(sum(value * in_{period}), n_{period}) AS mean_{period}"
                )
                for period in (REFERENCE, CURRENT)
            ),
            *(
                expr(f"{sql} FILTER (WHERE tested) AS {name}")
                for name, sql in aggregates.items()
            ),
        )
    )


def _apply_drift_tests(stats: DataFrame, tests: Sequence[DriftTest]) -> DataFrame:
    def dispatch_by_test(exprs: Sequence[str]) -> Column:
        return coalesce(
            *(
                when(col("test_name") == test.name, expr(sql))
                for test, sql in zip(tests, exprs)
            )
        )

    drift_conditions = [
        f"score {'<' if test.is_p_value else '>='} {double(test.threshold)}"
        for test in tests
    ]
    return (
        stats.withColumn(
            "statistic",
            when(col("tested"), dispatch_by_test([test.statistic for test in tests])),
        )
        .withColumn(
            "score",
            when(col("tested"), dispatch_by_test([test.score for test in tests])),
        )
        .withColumn("drifted", dispatch_by_test(drift_conditions).eqNullSafe(True))
    )
