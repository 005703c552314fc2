"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in one task, which fails when one customer, process or model accounts for much
of the data. ``with_running_aggregates`` computes the same results over equal-sized range partitions (slices):

1. Materialize and count the rows. If skew is low enough, use a regular window.
2. Sample range boundaries over (group, sort order), and assign each row to a slice by binary search.
3. Compute subtotals for each slice's first and last group, the only ones that can span slices. These
   subtotals, at most two rows per slice, determine the carry-over from the other slices.
4. Evaluate the window within each slice and combine the result with the carry-over.

The rows are shuffled once. The boundaries are part of the query plan, so a retried task gets the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, struct

from sparkrisk.frames import materialize_summary
from sparkrisk.functions.draws import uniform
from sparkrisk.functions.numeric import double, quoted
from sparkrisk.operators.rows import with_columns_no_pushdown
from sparkrisk.scratch import store
from sparkrisk.session import rows_per_slice, shuffle_partitions

_MAX_SKEW_FACTOR = 2
_SAMPLES_PER_SLICE = 500
_MAX_SAMPLES = 1_000_000

_THIS_ROW = "CURRENT ROW"
_ROW_BEFORE = "1 PRECEDING"
_LAST_ROW = "UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """The sum or maximum of the SQL expression ``value``, from a group's first row to the frame bound ``through``."""

    function: str
    value: str
    through: str

    def within_slice(self, window: str) -> str:
        window_expr = self._over(self.value, window, self.through)
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def subtotal(self) -> str:
        return f"{self.function}({self.value})"

    def across_slices(self, subtotal_col: str) -> str:
        frame_end = _LAST_ROW if self.through == _LAST_ROW else _ROW_BEFORE
        return self._over(
            subtotal_col, "PARTITION BY _group ORDER BY _slice", frame_end
        )

    def combine(self, local_col: str, carry_col: str) -> str:
        if self.through == _LAST_ROW:
            return f"coalesce({carry_col}, {local_col})"
        return (
            f"{local_col} + coalesce({carry_col}, 0)"
            if self.function == "sum"
            else f"greatest({local_col}, {carry_col})"
        )

    def _over(self, value: str, window: str, frame_end: str) -> str:
        return f"{self.function}({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def running_sum(value: str) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row."""
    return RunningAggregate("sum", value, _THIS_ROW)


def group_sum(value: str) -> RunningAggregate:
    """Define a sum over the current row's entire group."""
    return RunningAggregate("sum", value, _LAST_ROW)


def running_max(value: str) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row, ignoring nulls."""
    return RunningAggregate("max", value, _THIS_ROW)


def max_before(value: str) -> RunningAggregate:
    """Define a maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate("max", value, _ROW_BEFORE)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    is_stored: bool = False,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Nulls sort first and NaN last. Rows that tie on ``order_by`` are accumulated one at a time. Each pass maps new
    column names to aggregates and may reference columns from earlier passes. Set ``is_stored`` if ``df`` is read
    directly from a table, so that it can be counted without being materialized first.
    """
    spark = df.sparkSession
    output_cols = [*df.columns, *(name for aggregates in passes for name in aggregates)]
    # A unique row ID breaks ties, so that a slice boundary can fall between duplicate rows.
    df = df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    order_by = [*order_by, "_serial"]
    df = df if is_stored else store(df)
    n_rows, max_partition_rows = _measure_partition_skew(df, keys)
    n_slices = min(math.ceil(n_rows / rows_per_slice(spark)), shuffle_partitions(spark))

    if max_partition_rows * n_slices <= _MAX_SKEW_FACTOR * n_rows:
        for aggregates in passes:
            df = _apply_window_aggregates(df, keys, order_by, aggregates)
    else:
        # Slicing scans the input several times, and the row IDs must be stable across scans.
        df = store(df) if is_stored else df
        boundaries = _compute_slice_boundaries(df, keys, order_by, n_rows, n_slices)
        df = with_bucket_index(
            _with_sort_key(df, keys, order_by),
            "_place",
            boundaries,
            n_slices - 1,
            "_slice",
        ).drop("_place")
        for aggregates in passes:
            df = _apply_sliced_aggregates(
                df, keys, order_by, aggregates, boundaries, n_slices
            )
    return df.selectExpr(*map(quoted, output_cols))


def with_bucket_index(
    df: DataFrame, value: str, boundaries: Column, n_boundaries: int, output_col: str
) -> DataFrame:
    """Add the number of sorted ``boundaries`` below the column ``value``, using binary search. Nulls get bucket 0."""
    columns = [quoted(name) for name in df.columns]
    search_df = df.withColumn("_cuts", boundaries).selectExpr("*", "0 AS _passed")
    for step in (2**power for power in reversed(range(n_boundaries.bit_length()))):
        index_expr = f"if(get(_cuts, _passed + {step - 1}) < {quoted(value)}, _passed + {step}, _passed)"
        search_df = search_df.selectExpr(*columns, "_cuts", f"{index_expr} AS _passed")
    return with_columns_no_pushdown(search_df, {output_col: "_passed"}).selectExpr(
        *columns, output_col
    )


def _measure_partition_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and that of the largest partition a shuffle on ``keys`` would produce."""
    partition_id = pmod(F.hash(*keys), lit(shuffle_partitions(df.sparkSession)))
    sizes = [size for _, size in df.groupBy(partition_id).count().collect()]
    return sum(sizes), max(sizes, default=0)


def _with_sort_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.withColumn("_group", struct(*keys)).withColumn(
        "_place", struct("_group", *order_by)
    )


def _compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int,
    n_slices: int,
) -> Column:
    """Return the upper-bound sort key of every slice except the last, as a constant array.

    The choice of boundaries affects only how balanced the slices are, not the aggregate results.
    """
    fraction = min(_SAMPLES_PER_SLICE * n_slices, _MAX_SAMPLES) / n_rows
    sample_df = _with_sort_key(
        df.where(f"{uniform(['_serial'], seed=0)} < {double(fraction)}"), keys, order_by
    )
    sort_keys_df = sample_df.selectExpr("sort_array(collect_list(_place)) AS places")
    boundaries_expr = f"transform(sequence(1L, {n_slices - 1}), i -> get(places, int(i * size(places) div {n_slices})))"
    return materialize_summary(
        sort_keys_df.selectExpr(f"{boundaries_expr} AS cuts")
    ).scalar()


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(map(quoted, order_by))}"
    return df.selectExpr(
        "*",
        *(f"{agg.within_slice(window)} AS {name}" for name, agg in aggregates.items()),
    )


def _apply_sliced_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    boundaries: Column,
    n_slices: int,
) -> DataFrame:
    carry_df = (
        df.withColumn("_cuts", boundaries)
        .where(
            "_group = get(_cuts, _slice - 1)._group OR _group = get(_cuts, _slice)._group"
        )
        .groupBy("_slice", *keys)
        .agg(*(expr(f"{agg.subtotal()} AS {name}") for name, agg in aggregates.items()))
        .withColumn("_group", struct(*keys))
        .selectExpr(
            "_slice",
            "_group",
            *(
                f"{agg.across_slices(name)} AS _carried_{name}"
                for name, agg in aggregates.items()
            ),
        )
    )
    # Presorting by a single column is much cheaper than the window's own sort, which then has little left to do.
    sliced_df = (
        df.drop("_group")
        .repartitionById(n_slices, "_slice")
        .sortWithinPartitions(order_by[0])
    )
    return (
        _apply_window_aggregates(sliced_df, [*keys, "_slice"], order_by, aggregates)
        .withColumn("_group", struct(*keys))
        .join(broadcast(carry_df), ["_slice", "_group"], "left")
        .withColumns(
            {
                name: expr(agg.combine(name, f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
    )
