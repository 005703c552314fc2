"""Skew-tolerant joins from a large DataFrame to a lookup table of any size with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from sparkrisk.frames import collect_aggregates
from sparkrisk.functions.numeric import quoted
from sparkrisk.scratch import checkpoint
from sparkrisk.session import max_broadcast_bytes, shuffle_partitions

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# Split hot keys into salt buckets well below the average task size, because several may hash to the same task.
_SPLITS_PER_TASK = 8

_VARIANTS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, joined on ``keys``.

    A table within the broadcast threshold is broadcast, which avoids shuffling the other side. A larger table
    uses a shuffle join, with each hot key salted in proportion to its share of the rows.
    ``traffic`` optionally names a table column with the left side's row count per key, which saves counting them.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    traffic: str | None = None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], traffic: str | None = None
    ) -> Lookup:
        """Checkpoint the table and estimate its size."""
        return cls.of_stored(checkpoint(table), keys, traffic)

    @classmethod
    def of_stored(
        cls, table: DataFrame, keys: Sequence[str], traffic: str | None = None
    ) -> Lookup:
        """Estimate the size of a table that is cheap to rescan."""
        size_exprs = [str(_estimate_fixed_row_bytes(table))]
        size_exprs += [
            f"coalesce(octet_length(string({quoted(name)})), 0)"
            for name in _variable_width_columns(table)
        ]
        stats = collect_aggregates(
            table, n_bytes=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        )
        return cls(table, keys, stats["n_bytes"], traffic)

    @classmethod
    def of_at_most(
        cls,
        max_rows: int,
        table: DataFrame,
        keys: Sequence[str],
        traffic: str | None = None,
    ) -> Lookup:
        """Bound a fixed-width table's size by ``max_rows``; checkpoint and measure it if too large to broadcast."""
        if _variable_width_columns(table):
            raise ValueError(
                f"A row count doesn't bound the size of {_variable_width_columns(table)}"
            )
        if (
            n_bytes := max_rows * _estimate_fixed_row_bytes(table)
        ) > max_broadcast_bytes(table.sparkSession):
            return cls.of(table, keys, traffic)
        return cls(table, keys, n_bytes, traffic)

    def join_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``rows``; ``how`` is left, inner, left_semi or left_anti.

        Hot keys cannot be detected up front on a stream, so join each micro-batch instead.
        """
        if self.n_bytes <= max_broadcast_bytes(rows.sparkSession):
            joined_df = rows.join(broadcast(self.table), list(self.keys), how)
        else:
            joined_df = self._join_salted(rows, how)
        lookup_cols = [name for name in joined_df.columns if name not in rows.columns]
        return joined_df.selectExpr(*map(quoted, [*rows.columns, *lookup_cols]))

    def _join_salted(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = broadcast(checkpoint(self._hot_keys(rows)))

        def with_salt_count(df: DataFrame) -> DataFrame:
            # Compare keys as a struct so that null, often the most skewed key, is salted too.
            keyed_df = df.withColumn("_key", struct(*self.keys))
            return keyed_df.join(hot_keys_df, "_key", "left").fillna({"_ways": 1})

        # A recomputed partition has the same rows, so its ID is a deterministic salt even for duplicate rows.
        salted_df = with_salt_count(rows).withColumn(
            "_salt", expr("spark_partition_id() % _ways")
        )
        replicated_df = with_salt_count(self.table).withColumn(
            "_salt", expr("explode(sequence(0, _ways - 1))")
        )
        salted_df = salted_df.drop("_key", "_ways")
        replicated_df = replicated_df.drop("_key", "_ways")
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Find the keys that need multiple salt buckets. There are only a few per task, regardless of cardinality."""
        if self.traffic:
            counts_df = self.table.select(*self.keys, col(self.traffic).alias("_rows"))
        else:
            counts_df = rows.groupBy(*self.keys).agg(expr("count(1) AS _rows"))
        row_fraction = try_divide("_rows", counts_df.agg(F.sum("_rows")).scalar())
        salt_count = ceil(
            row_fraction * shuffle_partitions(rows.sparkSession) * _SPLITS_PER_TASK
        ).cast("int")
        hot_keys_df = counts_df.select(
            struct(*self.keys).alias("_key"), salt_count.alias("_ways")
        ).where("_ways > 1")
        return hot_keys_df.groupBy("_key").agg(expr("max(_ways) AS _ways"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    traffic: str | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` with a broadcast or salted join, depending on its size; see ``Lookup``."""
    return Lookup.of(table, keys, traffic).join_to(rows, how)


def cross_join_variants(
    rows: DataFrame, variants_df: DataFrame, n_variants: int
) -> DataFrame:
    """Cross join ``rows`` with ``n_variants`` rows of parameters, such as models.

    Variants stay in a DataFrame, so there can be any number of them. They are joined in blocks of bounded size.
    """
    n_blocks = max(1, math.ceil(n_variants / _VARIANTS_PER_BLOCK))
    blocks_df = variants_df.withColumn(
        "_block", pmod(F.hash(*variants_df.columns), lit(n_blocks))
    )
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS _block"
    )
    return (
        Lookup.of_at_most(n_variants, blocks_df, ["_block"])
        .join_to(replicated_df, "inner")
        .drop("_block")
    )


def with_global_aggregates(
    rows: DataFrame, precomputed_df: DataFrame | None = None, /, **aggregates: str
) -> DataFrame:
    """Add global SQL aggregates to every row, reading them from the single-row ``precomputed_df`` if provided."""
    summary_df = (
        rows.select(*(expr(sql).alias(name) for name, sql in aggregates.items()))
        if precomputed_df is None
        else precomputed_df
    )
    summary_struct = summary_df.select(struct(*aggregates)).scalar()
    return (
        rows.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def _estimate_fixed_row_bytes(table: DataFrame) -> int:
    return 16 + 8 * len(table.columns)


def _variable_width_columns(table: DataFrame) -> list[str]:
    return [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
