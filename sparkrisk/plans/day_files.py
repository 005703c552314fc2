"""Queries that clean the daily transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparkrisk.jobs.cleaning import (
    clean_files,
    clean_new_files,
    merge_lines,
    get_transaction_table,
)
from sparkrisk.operators.cleaning import parse_lines, get_rejected_lines
from sparkrisk.operators.loads import split_into_loads
from sparkrisk.plans.inputs import read_archived_lines, restore_landing_folder
from sparkrisk.schemas import TRANSACTION_FIELDS
from sparkrisk.scratch import create_scratch_folder, store
from sparkrisk.sources.day_files import OutputFolder
from sparkrisk.sources.tables import read_table
from sparkrisk.streaming.day_files import clean_arriving_files, read_cleaned
from sparkrisk.streaming.runner import run_available


def read_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all daily files into typed rows. Invalid fields become null."""
    return parse_lines(restore_landing_folder(spark, data_dir).read()).select(
        "file_name", *TRANSACTION_FIELDS
    )


def clean_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each daily file, write it to its own Parquet output, and return the cleaned rows."""
    return clean_files(
        restore_landing_folder(spark, data_dir),
        OutputFolder(spark, create_scratch_folder(spark, "cleaned")),
    )


def clean_new_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily files missing from the output bucket's inventory, and return a status report for all files."""
    output = OutputFolder(spark, create_scratch_folder(spark, "cleaned"))
    inventory = read_table(spark, data_dir, "result_objects")
    return clean_new_files(restore_landing_folder(spark, data_dir), output, inventory)


def day_file_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write the lines rejected as incomplete to a quarantine table, each with its rejection reason."""
    return store(get_rejected_lines(read_archived_lines(spark, data_dir)), quarantine)


def merge_day_files(spark: SparkSession, data_dir: str, n_loads: int = 3) -> DataFrame:
    """Upsert the daily files into one table in incremental loads, deduplicating resent and amended rows by id."""
    table = get_transaction_table(spark, create_scratch_folder(spark, "transactions"))
    for load in split_into_loads(
        read_archived_lines(spark, data_dir), "hash(file_name)", n_loads
    ):
        merge_lines(load, table)
    return table.read().select(*TRANSACTION_FIELDS, "file_name")


def stream_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily files with a streaming query on the landing folder, and summarize each file's output."""
    folder = create_scratch_folder(spark, "watched")
    landing = restore_landing_folder(spark, data_dir)
    run_available(
        clean_arriving_files(landing, f"{folder}/cleaned"), f"{folder}/progress"
    )
    return (
        read_cleaned(spark, f"{folder}/cleaned")
        .groupBy("file_name")
        .agg(
            expr("count(1) AS n_rows"),
            expr("min(transaction_id) AS min_transaction_id"),
            expr("max(transaction_id) AS max_transaction_id"),
        )
    )
