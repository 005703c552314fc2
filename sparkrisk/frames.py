"""Helpers for inspecting DataFrames and creating small ones between job steps."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, such as a job summary.

    Using Arrow embeds the rows in the query plan, whereas passing a list would start a Python worker on every core.
    """
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def to_parquet_bytes(rows: Iterable[Sequence], schema: StructType) -> bytes:
    """Serialize a small number of Python rows to Parquet bytes, avoiding the overhead of a Spark job."""
    pq.write_table(_to_arrow_table(rows, schema), buffer := io.BytesIO())
    return buffer.getvalue()


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Eagerly compute a single-row summary so that it is embedded in downstream query plans."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def collect_aggregates(rows: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate SQL aggregates over all rows and return the results by name.

    An ``Observation`` would avoid this extra pass, but in Spark 4.1 it makes the session unserializable, which breaks
    scoring with any newly fitted Spark ML classifier.
    """
    return (
        rows.selectExpr(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def get_time_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a timestamp column's min and max as literals for predicate pushdown, or nulls if it has no values."""
    bounds = collect_aggregates(
        rows, first=f"unix_micros(min({column}))", last=f"unix_micros(max({column}))"
    )
    return timestamp_micros(lit(bounds["first"]).cast("long")), timestamp_micros(
        lit(bounds["last"]).cast("long")
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))
