"""Clean and store the transaction history, and compute terminal risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.frames import collect_aggregates
from sparkrisk.jobs.transactions import clean_day
from sparkrisk.operators import cleaning, risk
from sparkrisk.plans.inputs import read_valid_transactions
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.sources.daily_table import DailyTable
from sparkrisk.sources.tables import read_table


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day before cleaning, after dropping incomplete rows, and after deduplicating by ID."""
    return cleaning.count_retained_rows(
        read_table(spark, data_dir, "card_transactions")
    )


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete record for each transaction ID across all days."""
    return cleaning.get_latest_complete_records(
        read_table(spark, data_dir, "card_transactions")
    )


def repair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the transaction history using the same rules as the streaming jobs."""
    return cleaning.repair(read_table(spark, data_dir, "card_transactions"))


def overwrite_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions partitioned by date, clean and overwrite the latest partition, and return the full table."""
    table = DailyTable(spark, f"{create_scratch_folder(spark, 'daily')}/transactions")
    table.create(read_table(spark, data_dir, "card_transactions"))
    latest_date = collect_aggregates(table.read(), latest="max(tx_date)")["latest"]
    if latest_date is not None:
        clean_day(table, latest_date)
    return table.read()


def terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, fraud count and fraud percentage per terminal."""
    return risk.cast_percent_to_float(
        risk.risk_by_terminal(read_valid_transactions(spark, data_dir))
    )


def attach_terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its terminal's counts and fraud percentage."""
    return risk.cast_percent_to_float(
        risk.attach_risk(read_valid_transactions(spark, data_dir))
    )


def terminal_risk_before_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with terminal risk from prior days only, to prevent target leakage."""
    transactions_df = read_valid_transactions(spark, data_dir).select(
        "transaction_id", "tx_datetime", "terminal_id", "tx_fraud"
    )
    return risk.cast_percent_to_float(
        risk.attach_prior_risk(transactions_df), "prior_percent"
    )
