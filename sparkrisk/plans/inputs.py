"""Input table readers and date ranges shared across queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators.cleaning import filter_usable
from sparkrisk.operators.periods import Batches, Period
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.session import total_cores
from sparkrisk.sources.day_files import LandingFolder, filter_day_files
from sparkrisk.sources.hourly_files import write_hourly_files
from sparkrisk.sources.tables import read_table

# The demand model's training and baseline period, and the month that follows it.
REFERENCE_PERIOD = Period(date(2011, 1, 1), date(2011, 1, 28))
CURRENT_PERIOD = Period(date(2011, 1, 29), date(2011, 2, 28))


def read_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that are valid for training and evaluation."""
    return filter_usable(read_table(spark, data_dir, "card_transactions"))


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the daily files."""
    return filter_day_files(read_table(spark, data_dir, "day_file_lines"))


def restore_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore the archived lines as text files in a new landing folder."""
    return LandingFolder.restore(
        read_table(spark, data_dir, "day_file_lines"),
        create_scratch_folder(spark, "landing"),
    )


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests logged by the scoring service."""
    return read_table(spark, data_dir, "scoring_requests")


def read_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly rental data for all stations."""
    return read_table(spark, data_dir, "rental_hours")


def export_hourly_files(spark: SparkSession, data_dir: str) -> str:
    """Export the hourly readings to a new folder as text files, at least one per core, and return its path."""
    readings_df = read_hourly_readings(spark, data_dir)
    folder = create_scratch_folder(spark, "hourly")
    write_hourly_files(
        readings_df,
        folder,
        max_rows_per_file=readings_df.count() // total_cores(spark) + 1,
    )
    return folder


def read_monitoring_batches(spark: SparkSession, data_dir: str) -> Batches:
    """Read the time ranges of the monitoring batches."""
    return Batches(read_table(spark, data_dir, "monitor_batches"))
