"""Spark session setup and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Library config keys: the minimum rows per task in an ordered scan, the maximum size of a broadcast table,
# and the input bytes per core in a file stream's micro-batch.
ROWS_PER_SLICE_KEY = "spark.sparkrisk.rowsPerSlice"
MAX_BROADCAST_BYTES_KEY = "spark.sparkrisk.maxBroadcastBytes"
BATCH_BYTES_PER_CORE_KEY = "spark.sparkrisk.batchBytesPerCore"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Tables up to this size are broadcast even with auto-broadcast disabled: they are no larger than a serialized task.
_NEGLIGIBLE_BYTES = 64 * 1024

# Applied only to keys that aren't already set on the session.
_DEFAULT_CONFIG = {
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default open cost adds 4 MB per file, which packs a directory's few large files into one task.
    "spark.sql.files.openCostInBytes": "256k",
    # A Python worker needs several times its batch size in memory, all of it outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state grows with the number of IDs and customers, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "sparkrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Executor sizing and shuffle partitions are left to the cluster or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and set the session time zone so that hours and dates are derived in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def to_utc(timestamp: datetime) -> datetime:
    """Mark a naive datetime as UTC, since PySpark would treat it as local time. Aware datetimes are unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the minimum number of rows per task for ordered scans and batch scoring."""
    return int(spark.conf.get(ROWS_PER_SLICE_KEY, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, falling back to the session's auto-broadcast threshold."""
    if configured_limit := spark.conf.get(MAX_BROADCAST_BYTES_KEY, None):
        return _parse_byte_size(configured_limit)
    return max(
        _NEGLIGIBLE_BYTES,
        _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "64m")),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def with_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting for queries started inside the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Cap the number of shuffle partitions for streaming queries started inside the block.

    A query opens one state store per partition regardless of state size, and Spark never coalesces them.
    """
    return with_setting(
        spark,
        _SHUFFLE_PARTITIONS_KEY,
        max(1, min(shuffle_partitions(spark), max_partitions)),
    )


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch of a file stream, sized for about one task per core."""
    return _parse_byte_size(
        spark.conf.get(BATCH_BYTES_PER_CORE_KEY, "128m")
    ) * total_cores(spark)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``10MB`` or ``1g``, into a number of bytes."""
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"{size!r} isn't a size in bytes")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t", "p"].index(match[2])
