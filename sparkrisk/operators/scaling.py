"""Min-max scaling of model features as scalar columns, with the ranges in a table that can be persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from sparkrisk.operators.risk import FEATURE_SHORT_NAMES

SCALED_COLUMNS = [f"scaled_{short_name}" for short_name in FEATURE_SHORT_NAMES.values()]


def compute_feature_ranges(df: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row with ``min_<feature>`` and ``max_<feature>`` for every feature, plus any extra SQL aggregates."""
    range_exprs = (
        f"double({agg}({name})) AS {agg}_{short_name}"
        for name, short_name in FEATURE_SHORT_NAMES.items()
        for agg in ("min", "max")
    )
    return df.selectExpr(*range_exprs, *aggregates)


def min_max_scale(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``SCALED_COLUMNS``: 0 at a feature's minimum, 1 at its maximum, and 0.5 if the two are equal."""
    scaled_exprs = []
    for name, short_name in FEATURE_SHORT_NAMES.items():
        low = f"_ranges.min_{short_name}"
        high = f"_ranges.max_{short_name}"
        scaled_exprs.append(
            f"if({high} = {low}, 0.5D, ({name} - {low}) / ({high} - {low})) AS scaled_{short_name}"
        )
    return (
        df.withColumn("_ranges", ranges.select(struct("*")).scalar())
        .selectExpr("*", *scaled_exprs)
        .drop("_ranges")
    )
