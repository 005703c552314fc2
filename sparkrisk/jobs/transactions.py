"""Maintenance jobs for the transaction history and the risk table derived from it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.files import FileSystem
from sparkrisk.operators.cleaning import drop_incomplete, filter_usable
from sparkrisk.operators.risk import count_frauds, merge_counts
from sparkrisk.operators.wire import encode_transactions
from sparkrisk.sources.batch_log import deterministic_id
from sparkrisk.sources.daily_table import DailyTable
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.topics import Topic

_log = logging.getLogger(__name__)


def clean_day(table: DailyTable, day: date) -> None:
    """Drop incomplete rows from one daily partition. No other partition is read or rewritten."""
    table.replace_day(day, drop_incomplete(table.read_day(day)))


def publish(transactions: DataFrame, topic: Topic) -> None:
    """Send transactions to a topic as keyed JSON messages, without their labels."""
    topic.send(encode_transactions(transactions))


def get_risk_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the risk table, which holds the counts and fraud percentage for each terminal."""
    return KeyedTable(spark, folder, ["terminal_id"])


def add_load_to_risk_table(
    table: KeyedTable, load_name: str, transactions: DataFrame
) -> None:
    """Incrementally add a load's transaction counts to the risk table, without rescanning the history.

    Adding counts isn't idempotent, so the load name is committed with its counts and already processed loads are
    skipped. Before the next commit, the name is written to a marker file, which identifies the load from then on.
    """
    fs = FileSystem(table.spark, table.folder)

    def get_marker_path(name: str) -> str:
        return f"{table.folder}/loads/{deterministic_id(name)}.json"

    if (last_load_name := table.progress()) is not None and not fs.exists(
        get_marker_path(last_load_name)
    ):
        fs.write_json(get_marker_path(last_load_name), last_load_name)
    if fs.exists(get_marker_path(load_name)):
        _log.info("The load %r is already counted in %s", load_name, table.folder)
        return
    counts = count_frauds(filter_usable(transactions).where("terminal_id IS NOT NULL"))
    table.accumulate(counts, merge_counts, progress=load_name)
