"""General row operations shared by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkrisk.functions.numeric import is_finite, quoted

_MAX_MERGE_PARTITIONS = 10_000


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. ``aggregates`` adds SQL
    aggregates over all rows of each key. Partial aggregation runs before the shuffle, so heavily skewed keys
    are safe.
    """
    return _deduplicate_by(df, keys, order_by, "max", aggregates)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` values for each key. See ``deduplicate_by_max``."""
    return _deduplicate_by(df, keys, order_by, "min", aggregates)


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    value_columns = dict.fromkeys(
        name for name in (*order_by, *df.columns) if name not in keys
    )
    aggregated = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({', '.join(map(quoted, value_columns))})) AS _kept"),
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
    )
    columns = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return aggregated.selectExpr(*columns, *aggregates)


def coalesce_for_merge(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, for stages whose tasks send large partial results to one reducer."""
    return df.coalesce(_MAX_MERGE_PARTITIONS)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from expensive SQL expressions, such as parsing, and block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would re-parse every
    row for each reference. The output of a single-row generator is never inlined.
    """
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    return df.withColumns(
        {
            name: expr(f"if({is_finite(quoted(name))}, double({quoted(name)}), NULL)")
            for name in columns
        }
    )
