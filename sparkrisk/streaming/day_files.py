"""Incremental cleaning of daily files as they arrive in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.files import FileSystem
from sparkrisk.frames import collect_aggregates
from sparkrisk.operators.cleaning import clean_lines
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl
from sparkrisk.sources.day_files import LandingFolder

_DEDUP_KEYS = ["file_name", "transaction_id"]


def clean_arriving_files(landing: LandingFolder, output: str) -> DataStreamWriter:
    """Write one complete row per file and transaction id to Parquet, partitioned by ``file_name`` and ``batch``.

    A multi-part file may span batches, so ids already written for it by an earlier batch are skipped. A retried
    batch overwrites its own partitions.
    """
    FileSystem(landing.spark, output).make_folder(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.check_readable()
        cleaned = clean_lines(batch_df)
        if batch_id > 0:
            # Collect the file names to prune other files' partitions. The set is bounded by what the stream just listed.
            file_names = collect_aggregates(batch_df, names="collect_set(file_name)")[
                "names"
            ]
            partition_filter = col("file_name").isin(file_names) & (
                col("batch") < batch_id
            )
            cleaned = cleaned.join(
                read_cleaned(batch_df.sparkSession, output).where(partition_filter),
                _DEDUP_KEYS,
                "left_anti",
            )
        writer = cleaned.withColumn("batch", lit(batch_id)).write.partitionBy(
            "file_name", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            output
        )

    return landing.watch().writeStream.foreachBatch(process_batch)


def read_cleaned(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``clean_arriving_files``."""
    return spark.read.schema(
        f"{to_ddl(TRANSACTION_FIELDS)}, file_name string, batch bigint"
    ).parquet(output)
