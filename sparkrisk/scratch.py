"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.files import FileSystem
from sparkrisk.session import with_setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sparkrisk-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that lasts for the lifetime of the application."""
    parent_dir = get_shared_folder(spark)
    return FileSystem(spark, parent_dir).make_temporary_folder(parent_dir, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. ``path`` defaults to a scratch directory.

    Prefer this to ``checkpoint`` for large DataFrames that are read repeatedly, since Parquet allows column pruning.
    """
    path = path or f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    # The write's shuffle files are never reused, but Spark would keep them until the next garbage collection.
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, True):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
