"""Publish to the transaction topic and run streaming jobs over its archived messages.

Jobs that process each message independently read the archive directly. The others use an ordered replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.jobs.scoring import clean_and_train_once, scoring_run
from sparkrisk.jobs.transactions import publish, get_risk_table
from sparkrisk.operators.risk import (
    FRAUD_PERCENT_COLUMN,
    cast_percent_to_float,
    risk_by_terminal,
)
from sparkrisk.operators.wire import decode_transactions
from sparkrisk.plans.inputs import restore_landing_folder, read_valid_transactions
from sparkrisk.scratch import create_scratch_folder, store
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.day_files import OutputFolder
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_table, stream_table
from sparkrisk.sources.topics import FolderTopic
from sparkrisk.streaming import messages, polls, stored_risk
from sparkrisk.streaming.runner import TableReplay, run_available
from sparkrisk.streaming.scoring import read_predictions


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transaction history and return each message with its decoded fields."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publish(read_table(spark, data_dir, "card_transactions"), topic)
    return decode_transactions(topic.sent(spark))


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed messages in either wire format into typed transactions."""
    stream = stream_table(spark, data_dir, "tx_messages")
    output = BatchLog(spark, create_scratch_folder(spark, "output"))
    run_available(
        messages.write_parsed_messages(stream, output),
        create_scratch_folder(spark, "progress"),
    )
    return output.read().drop("batch")


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and return them with their rejection reasons."""
    stream = stream_table(spark, data_dir, "tx_messages")
    output = BatchLog(spark, create_scratch_folder(spark, "output"))
    run_available(
        messages.quarantine_rejected(stream, output),
        create_scratch_folder(spark, "progress"),
    )
    return output.read().select("message_id", "poll_id", "reason", "n_bytes")


def stream_clean_across_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair transactions and deduplicate them across polls."""
    replay, output = _create_replay(spark, data_dir, "message_id")
    replay.run(messages.deduplicate_transactions(replay.stream, output))
    return output.read().drop("batch")


def stream_dedup_bounded_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions within a one-hour watermark."""
    replay, output = _create_replay(spark, data_dir, "unix_micros(sent_at)")
    replay.run(messages.deduplicate_within_watermark(replay.stream, output))
    return output.read().select(
        "message_id", "sent_at", "transaction_id", "tx_datetime", "tx_amount"
    )


def stream_score_transactions(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Score the stream with the active model, computing terminal risk within each poll."""
    replay, output = _create_replay(spark, data_dir, "poll_id")
    run_log = RunLog(spark, f"{replay.folder}/log")
    with scoring_run(
        ModelStore(spark, data_dir), output, run_log, model_id=model_id
    ) as scorer:
        replay.run(scorer.score(replay.stream, whole_polls=True))
    return read_predictions(output).drop("tx_fraud", "probability")


def clean_train_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw day files, train a model on them, and score the stream with that model."""
    replay, output = _create_replay(spark, data_dir, "poll_id")
    model_store = ModelStore(spark, f"{replay.folder}/models")
    run_log = RunLog(spark, f"{replay.folder}/log")
    landing = restore_landing_folder(spark, data_dir)
    cleaned = OutputFolder(spark, f"{replay.folder}/cleaned")
    run_id = clean_and_train_once(landing, cleaned, model_store, run_log, output)
    with scoring_run(model_store, output, run_log, model_run_id=run_id) as scorer:
        replay.run(scorer.score(replay.stream, whole_polls=True))
    base_columns = [
        "poll_id",
        "transaction_id",
        "message_id",
        "tx_datetime",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    ]
    return read_predictions(output).select(
        *base_columns, FRAUD_PERCENT_COLUMN, "probability", "prediction"
    )


def stream_score_stored_risk(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Score the stream with the active model, using terminal risk precomputed from the training history."""
    risk_df = store(risk_by_terminal(read_valid_transactions(spark, data_dir)))
    model = ModelStore(spark, data_dir).in_service(model_id)
    stream = stream_table(spark, data_dir, "tx_messages")
    topic = FolderTopic(create_scratch_folder(spark, "answers"))
    run_available(
        stored_risk.score_with_stored_risk(stream, risk_df, model, topic),
        create_scratch_folder(spark, "progress"),
    )
    return stored_risk.decode_responses(topic.sent(spark))


def stream_running_terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's cumulative counts and fraud percentage over the whole stream."""
    replay, output = _create_replay(spark, data_dir, "poll_id")
    table = get_risk_table(spark, output.folder)
    replay.run(polls.track_terminal_risk(replay.stream, table))
    return cast_percent_to_float(table.read().where("cnt_transactions > 0"))


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the message count and processing throughput of each poll."""
    replay, output = _create_replay(spark, data_dir, "poll_id")
    with RunLog(spark, f"{replay.folder}/log").run(
        "stream_throughput", {"output": output.folder}
    ) as run:
        replay.run(polls.measure_throughput(replay.stream, output, run))
    return polls.read_throughput(output)


def _create_replay(
    spark: SparkSession, data_dir: str, position: str
) -> tuple[TableReplay, BatchLog]:
    replay = TableReplay(read_table(spark, data_dir, "tx_messages"), position)
    return replay, BatchLog(spark, f"{replay.folder}/output")
