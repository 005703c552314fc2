"""Point-in-time (as-of) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from sparkrisk.operators.ordered import running_max, with_running_aggregates


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the latest history record for each row's join key at or before its ``time_col``.

    ``order_by`` lists the history's timestamp column followed by tie-breaker columns; nulls sort first. A null
    join key or timestamp never matches.

    To avoid joining each row to all earlier records, both sides are unioned into one timeline per key and the latest
    history record is forward-filled. The cost is a sort, and a hot key's timeline is split across tasks.
    """
    value_cols = [name for name in history.columns if name not in (*keys, *order_by)]
    records = history.dropna(subset=[*keys, order_by[0]]).select(
        *keys,
        col(order_by[0]).alias(time_col),
        lit(False).alias("_asks"),
        struct(*order_by, *value_cols).alias("_fact"),
    )
    timeline = df.withColumn("_asks", lit(True)).unionByName(
        records, allowMissingColumns=True
    )
    filled_df = with_running_aggregates(
        timeline, keys, [time_col, "_asks"], {output_col: running_max("_fact")}
    )
    return filled_df.where("_asks").select(*df.columns, output_col)
