"""Persisted micro-batch history, for results that must not depend on batch boundaries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.sources.batch_log import BatchLog


class BatchJournal:
    """Persists each batch with its own and earlier batches' high-water marks of the integer SQL expression ``position``.

    Keyed streaming state would hold all of a key's pending rows in one value. The journal stores them in Parquet for
    parallel reads, and uses the high-water marks to skip batches. No earlier batch is read while the stream is in order.
    """

    def __init__(self, spark: SparkSession, folder: str, position: str):
        self._log = BatchLog(spark, folder)
        self._position = position

    def record(
        self, batch_df: DataFrame, batch_id: int, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Persist a batch and return the stored rows and their metadata, including the SQL ``aggregates`` results."""
        previous_metadata = self._log.note(batch_id - 1) if batch_id else {}
        high_water_marks = [
            previous_metadata[key]
            for key in ("highest", "highest_before")
            if previous_metadata.get(key) is not None
        ]
        base_metadata = {"highest_before": max(high_water_marks, default=None)}
        metadata = self._log.write(
            batch_df,
            batch_id,
            base_metadata,
            highest=f"max({self._position})",
            **aggregates,
        )
        return self._log.read([batch_id]).drop("batch"), metadata

    def earlier(self, batch_id: int, min_position: int | None) -> DataFrame | None:
        """Return rows at or after ``min_position`` from batches before the recorded ``batch_id``, or None if none exist."""

        def is_in_range(high_water_mark: int | None) -> bool:
            return (
                high_water_mark is not None
                and min_position is not None
                and high_water_mark >= min_position
            )

        batch_ids, metadata = [], self._log.note(batch_id)
        while is_in_range(metadata["highest_before"]):
            batch_id -= 1
            metadata = self._log.note(batch_id)
            if is_in_range(metadata["highest"]):
                batch_ids.append(batch_id)
        return (
            self._log.read(batch_ids)
            .where(f"{self._position} >= {min_position}")
            .drop("batch")
            if batch_ids
            else None
        )
