"""Assign hourly readings (``dteday``, ``hr``) to whole-day periods and monitoring batches."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from sparkrisk.frames import collect_aggregates
from sparkrisk.functions.numeric import SECONDS_PER_DAY, integers
from sparkrisk.operators.joins import Lookup, cross_join_variants

# Values of the ``period`` column that identify the two sides of a comparison.
REFERENCE, CURRENT = "reference", "current"

_HOUR_TS = f"timestamp_seconds(unix_date(dteday) * {SECONDS_PER_DAY}L + hr * 3600L)"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def holds(self, date_col: str = "dteday") -> Column:
        return col(date_col).between(self.first_day, self.last_day)


@dataclass(frozen=True, eq=False)
class Comparison:
    """A predicate that selects the reference rows, and the batches to compare against them. They may overlap.

    Batches are either a table of time ranges or a small mapping from ``batch_id`` to predicate.
    """

    reference: Column
    batches: Batches | Mapping[int, Column]

    @classmethod
    def of_two(cls, reference: Column, current: Column) -> Comparison:
        """Create a comparison of a single current sample (batch 0) against the reference."""
        return cls(reference, {0: current})

    def current(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching batch, with ``batch_id``. An existing ``batch_id`` column is reused."""
        if "batch_id" in df.columns:
            return df.where("batch_id IS NOT NULL")
        if isinstance(self.batches, Batches):
            return self.batches.assign(df)
        batch_ids = array(
            *(when(predicate, batch_id) for batch_id, predicate in self.batches.items())
        ).cast("array<bigint>")
        matched_df = df.where(reduce(operator.or_, self.batches.values(), lit(False)))
        return matched_df.withColumn("batch_id", explode(batch_ids)).where(
            "batch_id IS NOT NULL"
        )

    def for_each_batch(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``batch_id``."""
        if isinstance(self.batches, Batches):
            return cross_join_variants(
                df, self.batches.ranges.select("batch_id"), len(self.batches)
            )
        return df.selectExpr("*", f"explode({integers(self.batches)}) AS batch_id")


def with_hour_ts(readings_df: DataFrame) -> DataFrame:
    """Add ``hour_ts``, the start of the reading's hour."""
    return readings_df.selectExpr("*", f"{_HOUR_TS} AS hour_ts")


def label_periods(
    readings_df: DataFrame, reference: Period, current: Period
) -> DataFrame:
    """Filter to readings in either period and add ``period``. Readings in both periods appear once for each."""
    filtered_df = readings_df.where(reference.holds() | current.holds())
    labels = [when(reference.holds(), REFERENCE), when(current.holds(), CURRENT)]
    if reference.last_day < current.first_day or current.last_day < reference.first_day:
        return filtered_df.withColumn("period", coalesce(*labels))
    return filtered_df.withColumn("period", explode(array(*labels))).where(
        "period IS NOT NULL"
    )


class Batches:
    """Any number of inclusive, possibly overlapping time ranges (``batch_id``, ``begin_ts``, ``end_ts``)."""

    def __init__(self, ranges_df: DataFrame):
        self.ranges = ranges_df
        self._count, self._first_day, self._last_day, self._n_days = collect_aggregates(
            ranges_df.selectExpr(
                "unix_date(date(begin_ts)) AS first", "unix_date(date(end_ts)) AS last"
            ),
            n_batches="count(1)",
            first_day="coalesce(min(first), 0)",
            last_day="coalesce(max(last), -1)",
            n_days="coalesce(sum(greatest(0, last - first + 1)), 0)",
        ).values()

    def __len__(self) -> int:
        return self._count

    def may_hold(self) -> Column:
        """Build a coarse predicate covering all batches that Spark can push down to the scan."""
        date_range = f"date_from_unix_date({self._first_day}) AND date_from_unix_date({self._last_day})"
        # An hour outside 0 to 23 rolls the reading over to another day.
        return expr(f"dteday BETWEEN {date_range} OR hr < 0 OR hr > 23")

    def assign(self, readings_df: DataFrame) -> DataFrame:
        """Return each reading once per matching batch, with ``hour_ts`` and ``batch_id``.

        Each range is exploded into one row per day that it overlaps. This turns the range join into an equi-join
        on the date, so a reading is only compared with the ranges that overlap its own day.
        """
        batch_days_df = self.ranges.where("begin_ts <= end_ts").selectExpr(
            "batch_id",
            "begin_ts",
            "end_ts",
            "explode(sequence(date(begin_ts), date(end_ts))) AS _day",
        )
        candidates_df = with_hour_ts(readings_df.where(self.may_hold())).selectExpr(
            "*", "date(hour_ts) AS _day"
        )
        joined_df = Lookup.of_at_most(self._n_days, batch_days_df, ["_day"]).join_to(
            candidates_df, "inner"
        )
        return joined_df.where("hour_ts BETWEEN begin_ts AND end_ts").drop(
            "_day", "begin_ts", "end_ts"
        )

    def against(self, reference: Period) -> Comparison:
        """Create a comparison of every batch against the reference period."""
        return Comparison(reference.holds(), self)
