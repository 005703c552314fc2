"""Incremental streaming aggregates. They use no watermark, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.operators.feature_store import Entity, FeatureSource
from sparkrisk.operators.periods import Batches
from sparkrisk.operators.regression import aggregate_metrics
from sparkrisk.sources.keyed_table import KeyedTable

# SQL expressions that merge the partial aggregates of each metric.
_METRIC_MERGE_EXPRS = {
    "n_rows": "sum(n_rows)",
    "me": "sum(me * n_rows) / sum(n_rows)",
    "mae": "sum(mae * n_rows) / sum(n_rows)",
    "rmse": "sqrt(sum(rmse * rmse * n_rows) / sum(n_rows))",
    "max_abs_error": "max(max_abs_error)",
}


def track_latest_features(
    source: FeatureSource, entity: Entity, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the latest feature record for every entity in each micro-batch."""
    return table.sink(source.newest(entity))


def track_batch_quality(
    errors: DataFrame, batches: Batches, table: KeyedTable
) -> DataStreamWriter:
    """Update the error metrics of a monitoring batch whenever new rows arrive for it."""

    def merge_metrics(partials: DataFrame) -> DataFrame:
        return partials.groupBy("batch_id").agg(
            *(expr(sql).alias(name) for name, sql in _METRIC_MERGE_EXPRS.items())
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.accumulate(
            aggregate_metrics(
                batches.assign(batch_df), ["batch_id"], list(_METRIC_MERGE_EXPRS)
            ),
            merge_metrics,
            version,
        )

    return errors.select("dteday", "hr", "error").writeStream.foreachBatch(
        process_batch
    )
