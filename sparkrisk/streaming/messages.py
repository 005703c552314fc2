"""Streaming jobs that parse, quarantine and deduplicate transaction messages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.frames import collect_aggregates
from sparkrisk.operators.cleaning import repair
from sparkrisk.operators.rows import deduplicate_by_min
from sparkrisk.operators.wire import parse_messages, filter_well_formed
from sparkrisk.schemas import TRANSACTION_FIELDS
from sparkrisk.scratch import checkpoint
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.keyed_table import KeyedTable

_DEDUP_KEYS = ["transaction_id"]

# Every batch reads a key range of seen ids, so these ranges are smaller than those of other tables.
_SEEN_IDS_RANGE_BYTES = 8 << 20


def write_parsed_messages(messages: DataFrame, output: BatchLog) -> DataStreamWriter:
    """Write every well-formed message as a typed row."""
    return output.sink(
        filter_well_formed(parse_messages(messages)).select(
            "message_id", "wire_format", *TRANSACTION_FIELDS
        )
    )


def quarantine_rejected(messages: DataFrame, output: BatchLog) -> DataStreamWriter:
    """Write malformed messages with their rejection reason and raw bytes, so they can be fixed and replayed."""
    rejected = parse_messages(messages).where("reason IS NOT NULL")
    return output.sink(
        rejected.selectExpr(
            *messages.columns, "reason", "octet_length(msg_value) AS n_bytes"
        )
    )


def write_transaction_batches(
    messages: DataFrame, write_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Pass well-formed messages, with their topic partition and offset, to ``write_batch``.

    After a crash, the last batch is retried with the same batch id. ``BatchLog.write`` handles this idempotently.
    """
    transactions = filter_well_formed(parse_messages(messages))
    records = transactions.select(
        "message_id", "topic_partition", "msg_offset", *TRANSACTION_FIELDS
    )
    return records.writeStream.foreachBatch(write_batch)


def deduplicate_transactions(messages: DataFrame, output: BatchLog) -> DataStreamWriter:
    """Repair and write each transaction once, keeping the lowest message id, however late its duplicates arrive.

    The only state is a table of seen ids stored with the output. Each batch reads only the key ranges covering its ids.
    """
    seen_ids = KeyedTable(
        output.spark,
        f"{output.folder}/_seen",
        _DEDUP_KEYS,
        range_bytes=_SEEN_IDS_RANGE_BYTES,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_by_min(batch_df, _DEDUP_KEYS, ["message_id"])
        if batch_id > 0:
            deduplicated = checkpoint(deduplicated)
            deduplicated = deduplicated.join(
                seen_ids.read(batch_id - 1, among=deduplicated),
                _DEDUP_KEYS,
                "left_anti",
            )
        output.write(repair(deduplicated).select(batch_df.columns), batch_id)
        seen_ids.publish(output.read([batch_id]).select(_DEDUP_KEYS), batch_id)

    transactions = filter_well_formed(parse_messages(messages)).select(
        "message_id", *TRANSACTION_FIELDS
    )
    return transactions.writeStream.foreachBatch(process_batch)


def deduplicate_within_watermark(
    messages: DataFrame, output: BatchLog, ttl: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Write a transaction unless its id was emitted less than ``ttl`` before it was sent; older ids expire from state.

    Uses the broker timestamp, not the transaction time. Late messages are still emitted if their id isn't in the state.
    """
    seen_ids = KeyedTable(
        output.spark,
        f"{output.folder}/_seen",
        _DEDUP_KEYS,
        range_bytes=_SEEN_IDS_RANGE_BYTES,
        clock="passed_at",
    )
    ttl_micros = ttl // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_by_min(
            batch_df, _DEDUP_KEYS, ["sent_at", "message_id"]
        )
        expiry_cutoff = None
        if batch_id > 0:
            deduplicated = checkpoint(deduplicated)
            expiry_cutoff = collect_aggregates(
                deduplicated, horizon=f"unix_micros(min(sent_at)) - {ttl_micros}"
            )["horizon"]
            with_state = deduplicated.join(
                seen_ids.read(batch_id - 1, among=deduplicated), _DEDUP_KEYS, "left"
            )
            deduplicated = with_state.where(
                f"passed_at IS NULL OR passed_at <= unix_micros(sent_at) - {ttl_micros}"
            )
        output.write(deduplicated.select(batch_df.columns), batch_id)
        seen_ids.publish(
            output.read([batch_id]).selectExpr(
                *_DEDUP_KEYS, "unix_micros(sent_at) AS passed_at"
            ),
            batch_id,
            expiry_cutoff,
        )

    transactions = filter_well_formed(parse_messages(messages)).select(
        "message_id", "sent_at", *TRANSACTION_FIELDS
    )
    return transactions.writeStream.foreachBatch(process_batch)
