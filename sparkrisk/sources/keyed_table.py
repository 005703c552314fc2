"""A versioned table on plain Parquet that holds one row per key and supports upserts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.files import FileSystem
from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.ordered import with_bucket_index
from sparkrisk.operators.rows import deduplicate_by_max
from sparkrisk.scratch import checkpoint
from sparkrisk.sources.batch_log import BatchLog


class _KeyRange(NamedTuple):
    """A snapshot file covering the keys above the previous range. The last range has no upper bound."""

    last_key: int | str
    path: str
    n_bytes: int
    newest: int | None


class KeyedTable:
    """A single-writer, merge-on-read table with versions numbered from 0. Keys are non-null integers or strings.

    Each version writes only its changed rows to ``changes``, so an interrupted write leaves the previous version
    intact. After ``snapshot_every`` versions or ``range_bytes`` of changes, the changes are compacted into a snapshot
    that is range-partitioned by the first key column. Only ranges containing a changed key are joined or rewritten.

    ``clock`` optionally names an integer time column that writers can use to expire rows older than a cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        range_bytes: int = 64 << 20,
        clock: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.changes = BatchLog(spark, f"{folder}/changes")
        self._files = FileSystem(spark, folder)
        self._snapshot_every = snapshot_every
        self._range_bytes = range_bytes
        self._clock = clock

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self.changes.latest()

    def progress(self) -> Any:
        """Return the writer's resume position stored with the latest version, or None before the first commit."""
        version = self.latest_version()
        return self.changes.note(version)["progress"] if version >= 0 else None

    def read(
        self,
        version: int | None = None,
        among: DataFrame | None = None,
        empty_schema: str | None = None,
    ) -> DataFrame:
        """Read a version (default: latest), optionally filtered to the keys in ``among``, which must be unique."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return self.changes.read([], empty_schema).drop("batch")
        base_version = self._base(version)
        ranges = self._ranges(base_version)
        selected_ranges = set(ranges) if among is None else self._touched(ranges, among)
        if base_version == version:
            df = self._scan(selected_ranges, version)
        else:
            changes_df = self.changes.read(range(base_version + 1, version + 1))
            changed_ranges = selected_ranges & self._touched(ranges, changes_df)
            df = self._scan(selected_ranges - changed_ranges, version).unionByName(
                self._apply(changes_df, changed_ranges, version)
            )
        return (
            df
            if among is None
            else df.join(among, self.keys, "left_semi").select(df.columns)
        )

    def upsert(
        self, source_df: DataFrame, precedence: Sequence[str], progress: Any = None
    ) -> None:
        """Upsert rows as the next version. Each key keeps its highest row by ``precedence``, whether existing or new.

        Conflicts with existing rows are resolved on read or during compaction, so the upsert itself doesn't scan them.
        """
        self._commit(
            deduplicate_by_max(source_df, self.keys, precedence),
            self.latest_version() + 1,
            progress,
            precedence,
        )

    def accumulate(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        progress: Any = None,
    ) -> None:
        """Merge new rows with the existing rows for their keys and commit the result as ``version`` (default: next).

        ``merge_fn`` aggregates rows to one per key, for example by summing their counts.
        """
        version = self.latest_version() + 1 if version is None else version
        changes_df = merge_fn(source_df)
        if version > 0:
            incoming_df = checkpoint(changes_df)
            changes_df = merge_fn(
                self.read(version - 1, among=incoming_df).unionByName(incoming_df)
            )
        self._commit(changes_df, version, progress)

    def publish(
        self, changes_df: DataFrame, version: int, expire_before: int | None = None
    ) -> None:
        """Idempotently commit ``changes_df`` as the given version, replacing existing rows with the same keys.

        If this triggers a snapshot, rows whose ``clock`` value is below ``expire_before`` may be dropped from it.
        """
        self._commit(changes_df, version, expire_before=expire_before)

    def sink(self, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the rows of a streaming aggregation updated by each micro-batch."""
        return aggregate_df.writeStream.outputMode("update").foreachBatch(self.publish)

    def _commit(
        self,
        changes_df: DataFrame,
        version: int,
        progress: Any = None,
        precedence: Sequence[str] = (),
        expire_before: int | None = None,
    ) -> None:
        base_version = self._base(version - 1)
        earlier_bytes = (
            0 if base_version == version - 1 else self._pending_bytes(version - 1)
        )
        metadata = {
            "progress": progress,
            "precedence": list(precedence),
            "base": base_version,
            "earlier_bytes": earlier_bytes,
        }
        self.changes.write(changes_df, version, metadata)
        is_snapshot_due = (
            version - base_version >= self._snapshot_every
            or self._pending_bytes(version) >= self._range_bytes
        )
        if is_snapshot_due and self._base(version) != version:
            self._write_snapshot(base_version, version, expire_before)

    def _write_snapshot(
        self, base_version: int, version: int, expire_before: int | None
    ) -> None:
        ranges = self._ranges(base_version)
        changes_df = self.changes.read(range(base_version + 1, version + 1))
        changed_ranges = self._touched(ranges, changes_df)
        merged_df, retained_ranges = (
            self._apply(changes_df, changed_ranges, version),
            set(ranges) - changed_ranges,
        )
        if expire_before is not None:
            merged_df = merged_df.where(col(self._clock) >= expire_before)
            retained_ranges = {
                key_range
                for key_range in retained_ranges
                if key_range.newest >= expire_before
            }

        # Partition the output by the previous key ranges so that no new file overlaps a retained range.
        n_bytes = self._pending_bytes(version) + sum(
            key_range.n_bytes for key_range in changed_ranges
        )
        partitioned_df = merged_df.repartitionByRange(
            max(1, math.ceil(n_bytes / self._range_bytes)), self.keys[0]
        )
        sorted_df = self._place(ranges, partitioned_df).sortWithinPartitions(
            "key_range", *self.keys
        )
        snapshot_dir = f"snapshots/{version}"
        sorted_df.write.mode("overwrite").partitionBy("key_range").parquet(
            f"{self.folder}/{snapshot_dir}"
        )

        written_df = self.spark.read.schema(sorted_df.schema).parquet(
            f"{self.folder}/{snapshot_dir}"
        )
        path_col = expr(
            f"concat('{snapshot_dir}/key_range=', key_range, '/', _metadata.file_name) AS path"
        )
        file_stats_df = written_df.groupBy(
            path_col, expr("_metadata.file_size AS n_bytes")
        ).agg(
            F.max(self.keys[0]).alias("last_key"),
            F.max(self._clock or lit(None)).alias("newest"),
        )
        new_ranges = [_KeyRange(**row.asDict()) for row in file_stats_df.collect()]
        self._files.write_json(
            self._snapshot_path(version), sorted([*retained_ranges, *new_ranges])
        )

    def _apply(
        self, changes_df: DataFrame, ranges: set[_KeyRange], version: int
    ) -> DataFrame:
        """Merge the changes into the given key ranges. Rows with unchanged keys bypass deduplication."""
        precedence = [*self.changes.note(version)["precedence"], "batch"]
        if not ranges:
            return (
                changes_df
                if version == 0
                else deduplicate_by_max(changes_df, self.keys, precedence)
            ).drop("batch")
        existing_df = self._scan(ranges, version).withColumn("batch", lit(-1))
        matched_df, unmatched_df = (
            existing_df.join(changes_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return (
            deduplicate_by_max(
                changes_df.unionByName(matched_df), self.keys, precedence
            )
            .unionByName(unmatched_df)
            .drop("batch")
        )

    def _touched(self, ranges: Sequence[_KeyRange], df: DataFrame) -> set[_KeyRange]:
        """Return the key ranges that may contain a key from ``df``."""
        if len(ranges) < 2:
            return set(ranges)
        return {
            ranges[index]
            for (index,) in self._place(ranges, df)
            .select("key_range")
            .distinct()
            .collect()
        }

    def _place(self, ranges: Sequence[_KeyRange], df: DataFrame) -> DataFrame:
        key = self.keys[0]
        boundaries = [key_range.last_key for key_range in ranges[:-1]]
        boundaries_col = create_local_dataframe(
            df.sparkSession, [(boundaries,)], f"cuts array<{dict(df.dtypes)[key]}>"
        ).scalar()
        return with_bucket_index(df, key, boundaries_col, len(boundaries), "key_range")

    def _scan(self, ranges: set[_KeyRange], version: int) -> DataFrame:
        paths = [f"{self.folder}/{key_range.path}" for key_range in sorted(ranges)]
        schema = self.changes.schema(version)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema.toDDL())
        )

    def _base(self, version: int) -> int:
        """Return the latest snapshot version at or before ``version``, or -1 if there is none."""
        if version < 0 or self._files.exists(self._snapshot_path(version)):
            return version
        return self.changes.note(version)["base"]

    def _ranges(self, base_version: int) -> list[_KeyRange]:
        return (
            []
            if base_version < 0
            else [
                _KeyRange(*entry)
                for entry in self._files.read_json(self._snapshot_path(base_version))
            ]
        )

    def _pending_bytes(self, version: int) -> int:
        return self.changes.note(version)["earlier_bytes"] + self.changes.size(version)

    def _snapshot_path(self, version: int) -> str:
        return f"{self.folder}/snapshots/{version}.json"
