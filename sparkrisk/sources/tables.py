"""Batch and streaming readers for the input tables, which share one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.schemas import SCHEMAS
from sparkrisk.session import bytes_per_batch, configure


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from any path using the schema of the named table."""
    return configure(spark).read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in place, in size-limited micro-batches of whole files with no ordering guarantee."""
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", bytes_per_batch(spark))
    )
    # The file stream source rejects a single file's path, but accepts a glob matching only that file or directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
