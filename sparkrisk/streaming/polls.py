"""Streaming jobs that aggregate by poll: a set of messages that the broker delivered together.

A micro-batch usually contains complete polls. If a poll spans batches, its earlier messages are read from a
journal and its result is corrected, so the output doesn't depend on batch boundaries.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.functions.numeric import double
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.risk import count_frauds, merge_counts
from sparkrisk.operators.rows import deduplicate_by_min
from sparkrisk.operators.wire import parse_messages, filter_well_formed
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl
from sparkrisk.scratch import checkpoint
from sparkrisk.sources.batch_log import BatchLog, current_stream_id, deterministic_id
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.run_log import Run
from sparkrisk.streaming.journal import BatchJournal

RATE_KEY = "transactions_per_second"

_POLL_METRIC_FIELDS = {
    "n_messages": "bigint",
    "n_well_formed": "bigint",
    "n_kept": "bigint",
    "seconds": "double",
}


@dataclass(frozen=True)
class PollBatch:
    """A micro-batch's parsed messages, plus any messages of the same polls from ``earlier`` batches."""

    batch_id: int
    arrived: DataFrame
    n_arrived: int
    earlier: DataFrame | None
    started: float

    def whole_polls(self) -> DataFrame:
        return (
            self.arrived
            if self.earlier is None
            else self.arrived.unionByName(self.earlier)
        )

    def seconds_so_far(self) -> float:
        return time.perf_counter() - self.started


def for_each_poll_batch(
    messages: DataFrame, folder: str, handler: Callable[[PollBatch], None]
) -> DataStreamWriter:
    """Parse each batch once, persist it to a hidden journal in the output ``folder``, and pass it to ``handler``."""
    journal = BatchJournal(messages.sparkSession, f"{folder}/_journal", "poll_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        new_messages, metadata = journal.record(
            batch_df, batch_id, n_rows="count(1)", lowest="min(poll_id)"
        )
        previous_messages = journal.earlier(batch_id, metadata["lowest"])
        if previous_messages is not None:
            previous_messages = lookup_join(
                previous_messages,
                new_messages.select("poll_id").distinct(),
                ["poll_id"],
                "left_semi",
            )
        handler(
            PollBatch(
                batch_id,
                new_messages,
                metadata["n_rows"],
                previous_messages,
                start_time,
            )
        )

    return parse_polls(messages).writeStream.foreachBatch(process_batch)


def parse_polls(messages: DataFrame) -> DataFrame:
    """Parse each message into its poll id, message id, transaction fields and, if malformed, rejection ``reason``."""
    return parse_messages(messages).select(
        "poll_id", "message_id", *TRANSACTION_FIELDS, "reason"
    )


def deduplicate_per_poll(parsed: DataFrame) -> DataFrame:
    """Keep the well-formed message with the lowest id for each poll and transaction."""
    return deduplicate_by_min(
        filter_well_formed(parsed), ["poll_id", "transaction_id"], ["message_id"]
    )


def track_terminal_risk(messages: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain each terminal's counts and fraud percentage across all polls, upserting changed terminals per batch."""

    def process_batch(batch: PollBatch) -> None:
        counts = count_frauds(deduplicate_per_poll(batch.whole_polls()))
        if batch.earlier is not None:
            previous_counts = count_frauds(deduplicate_per_poll(batch.earlier))
            counts = counts.union(
                previous_counts.selectExpr(
                    "terminal_id", "-cnt_transactions", "-cnt_frauds"
                )
            )
        table.accumulate(counts, merge_counts, batch.batch_id)

    return for_each_poll_batch(messages, table.folder, process_batch)


def measure_throughput(
    messages: DataFrame, output: BatchLog, run: Run
) -> DataStreamWriter:
    """Time the parsing and deduplication of each poll, and log its throughput while the stream runs.

    A batch's elapsed time is allocated to its polls in proportion to their message counts.
    """

    def process_batch(batch: PollBatch) -> None:
        poll_metrics = checkpoint(_compute_poll_metrics(batch))
        seconds_per_message = double(batch.seconds_so_far() / max(batch.n_arrived, 1))
        output.write(
            poll_metrics.selectExpr(
                "*", f"n_messages * {seconds_per_message} AS seconds"
            ),
            batch.batch_id,
        )
        rates = output.read([batch.batch_id]).selectExpr(
            f"{run.run_id}L AS run_id",
            f"'{RATE_KEY}' AS metric_key",
            "n_messages / seconds AS metric_value",
            "poll_id AS metric_step",
            "now() AS logged_at",
        )
        run.log.log_once(
            rates, deterministic_id(current_stream_id(output.spark), batch.batch_id)
        )

    return for_each_poll_batch(messages, output.folder, process_batch)


def read_throughput(output: BatchLog) -> DataFrame:
    """Read the output of ``measure_throughput``, aggregated to one row per poll."""
    partials = output.read(
        empty_schema=f"poll_id bigint, {to_ddl(_POLL_METRIC_FIELDS)}"
    )
    poll_metrics = partials.groupBy("poll_id").agg(
        *(F.sum(name).alias(name) for name in _POLL_METRIC_FIELDS)
    )
    return poll_metrics.selectExpr("*", "n_messages / seconds AS messages_per_second")


def _compute_poll_metrics(batch: PollBatch) -> DataFrame:
    """Compute the batch's incremental message counts for each of its polls."""
    messages = batch.arrived.withColumn("is_new", lit(True))
    if batch.earlier is not None:
        messages = messages.unionByName(batch.earlier.withColumn("is_new", lit(False)))
    per_transaction = messages.groupBy(
        "poll_id", expr("if(reason IS NULL, transaction_id, NULL) AS id")
    ).agg(expr("count_if(is_new) AS arrivals"), expr("every(is_new) AS is_first"))
    return per_transaction.groupBy("poll_id").agg(
        expr("sum(arrivals) AS n_messages"),
        expr("sum(if(id IS NULL, 0, arrivals)) AS n_well_formed"),
        expr("count_if(id IS NOT NULL AND is_first) AS n_kept"),
    )
