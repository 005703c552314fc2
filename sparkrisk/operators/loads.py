"""Split a table into consecutive loads of roughly equal size for backfilling the incremental jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkrisk.functions.numeric import integers
from sparkrisk.operators.ordered import with_bucket_index
from sparkrisk.operators.sketches import approx_quantiles_sql, aggregate_sketches


def compute_load_boundaries(df: DataFrame, split_expr: str, n_loads: int) -> list[int]:
    """Estimate the upper bound of the integer SQL expression ``split_expr`` for every load except the last."""
    probabilities = [i / n_loads for i in range(1, n_loads)]
    if not probabilities:
        return []
    return aggregate_sketches(
        df, [], ends=approx_quantiles_sql(split_expr, probabilities)
    ).first().ends or [0] * len(probabilities)


def split_into_loads(df: DataFrame, split_expr: str, n_loads: int) -> list[DataFrame]:
    """Split all rows into disjoint loads by ``split_expr``. Equal values share a load, and nulls go to the first."""
    boundaries = compute_load_boundaries(df, split_expr, n_loads)
    predicates = [
        "true",
        *(
            f"({split_expr} IS NOT NULL AND {split_expr} > {bound})"
            for bound in boundaries
        ),
        "false",
    ]
    return [
        df.where(f"{above_lower} AND NOT {above_upper}")
        for above_lower, above_upper in zip(predicates, predicates[1:])
    ]


def with_load_index(
    df: DataFrame, split_expr: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add each row's zero-based load index."""
    position_df = df.selectExpr("*", f"{split_expr} AS _position")
    return with_bucket_index(
        position_df,
        "_position",
        expr(integers(boundaries)),
        len(boundaries),
        output_col,
    ).drop("_position")
