"""Per-poll stream scoring, with terminal risk computed from the poll itself.

A prediction depends on the entire poll and can't be retracted once sent. A poll is therefore scored only when it is
known to be complete, and each of its transactions is published once.
"""

from __future__ import annotations

import time
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.frames import collect_aggregates
from sparkrisk.operators.cleaning import repair
from sparkrisk.operators.joins import Lookup
from sparkrisk.operators.risk import (
    FRAUD_PERCENT_COLUMN,
    count_frauds,
    cast_percent_to_float,
    risk_from_counts,
    with_hour,
)
from sparkrisk.operators.scoring import LinearModel, score
from sparkrisk.operators.wire import JSON_KEYS, as_keyed_json
from sparkrisk.schemas import TRANSACTION_FIELDS, to_ddl
from sparkrisk.session import rows_per_slice
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.run_log import Run
from sparkrisk.sources.topics import Topic
from sparkrisk.streaming.polls import RATE_KEY, deduplicate_per_poll, parse_polls

EXPERIMENT = "stream_scoring"

PREDICTION_FIELDS = {
    "poll_id": "bigint",
    "message_id": "bigint",
    **{name: TRANSACTION_FIELDS[name] for name in (*JSON_KEYS, "tx_fraud")},
    FRAUD_PERCENT_COLUMN: "float",
    "probability": "double",
    "prediction": "int",
}


@dataclass(frozen=True)
class PollScorer:
    """Cleans and scores each poll, and logs each batch's throughput and message count to ``run``.

    Predictions are written to ``output`` exactly once, for ``read_predictions``, and sent to ``topic`` without labels.
    Kafka delivery is at-least-once: a batch is resent if the job crashes right after sending it.
    """

    model: LinearModel
    output: BatchLog
    run: Run
    topic: Topic | None = None

    def score(self, messages: DataFrame, whole_polls: bool = False) -> DataStreamWriter:
        """Build the streaming job. Set ``whole_polls`` for sources like Kafka that never split a poll across batches.

        Otherwise the latest poll is buffered until a newer one starts or ``finish`` is called. Late messages for an
        already published poll are scored as a separate group, and only their new transactions are published.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.perf_counter()
            is_retry = self.output.has(2 * batch_id)
            batch_df.persist()
            try:
                batch_stats = collect_aggregates(
                    batch_df,
                    n_rows="count(1)",
                    lowest="min(poll_id)",
                    highest="max(poll_id)",
                )
                if whole_polls:
                    self._publish(
                        self._predict(batch_df, batch_stats["n_rows"]), 2 * batch_id
                    )
                else:
                    self._publish_complete_polls(batch_df, batch_id, **batch_stats)
            finally:
                batch_df.unpersist()
            if not is_retry:
                self.run.add_input(batch_stats["n_rows"])
                self.run.log_step(
                    RATE_KEY,
                    batch_id,
                    batch_stats["n_rows"] / (time.perf_counter() - start_time),
                )

        return parse_polls(messages).writeStream.foreachBatch(process_batch)

    def finish(self) -> None:
        """Flush the buffered poll. Call this after the stream has consumed all its input and stopped."""
        if (batch_id := self._held.latest()) >= 0:
            buffered = self._held.read([batch_id])
            self._publish(self._predict(buffered, buffered.count()), 2 * batch_id + 1)

    @property
    def _held(self) -> BatchLog:
        """The buffer that stores the latest poll's messages after each batch."""
        return BatchLog(self.output.spark, f"{self.output.folder}/_held")

    def _publish_complete_polls(
        self,
        rows: DataFrame,
        batch_id: int,
        n_rows: int,
        lowest: int | None,
        highest: int | None,
    ) -> None:
        """Publish complete polls and buffer the latest seen. Polls below ``first_unsent_id`` are already published."""
        latest_poll_id, first_unsent_id = highest, None
        if (
            batch_id
            and (previous_metadata := self._held.note(batch_id - 1))["newest"]
            is not None
        ):
            latest_poll_id = (
                previous_metadata["newest"]
                if highest is None
                else max(highest, previous_metadata["newest"])
            )
            if self.output.has(2 * batch_id - 1):
                first_unsent_id = previous_metadata["newest"] + 1
            else:
                first_unsent_id = previous_metadata["first_unsent"]
                n_rows = n_rows + previous_metadata["n_rows"]
                rows = rows.unionByName(self._held.read([batch_id - 1]).drop("batch"))
            if lowest is not None and lowest < first_unsent_id:
                rows = rows.join(
                    self._sent_since(lowest, batch_id),
                    ["poll_id", "transaction_id"],
                    "left_anti",
                )

        is_latest_poll = col("poll_id").eqNullSafe(latest_poll_id)
        metadata = {
            "newest": latest_poll_id,
            "first_unsent": (
                latest_poll_id
                if first_unsent_id is None
                else max(first_unsent_id, latest_poll_id)
            ),
        }
        self._held.write(
            rows.where(is_latest_poll), batch_id, metadata, n_rows="count(1)"
        )
        self._publish(self._predict(rows.where(~is_latest_poll), n_rows), 2 * batch_id)

    def _sent_since(self, poll_id: int, batch_id: int) -> DataFrame:
        """Read earlier batches' predictions for ``poll_id`` and later polls, skipping batches that predate it."""

        def has_poll_started(previous_batch_id: int) -> bool:
            latest_poll_id = self._held.note(previous_batch_id)["newest"]
            return latest_poll_id is not None and latest_poll_id >= poll_id

        first_batch_id = bisect_left(range(batch_id), True, key=has_poll_started)
        output_batch_ids = list(
            filter(self.output.has, range(2 * first_batch_id, 2 * batch_id))
        )
        return self.output.read(output_batch_ids, to_ddl(PREDICTION_FIELDS)).where(
            col("poll_id") >= poll_id
        )

    def _predict(self, parsed: DataFrame, n_rows: int) -> DataFrame:
        join_keys = ["poll_id", "terminal_id"]
        # Parsing already ran on all cores. For the remaining steps, a typical batch is too small to justify a shuffle.
        parsed = parsed.coalesce(1 + n_rows // rows_per_slice(parsed.sparkSession))
        # Spark would infer this null filter for the counts only, preventing exchange reuse across both sides of the join.
        cleaned = repair(deduplicate_per_poll(parsed.where("poll_id IS NOT NULL")))
        risk_lookup = Lookup.of_at_most(
            n_rows,
            risk_from_counts(count_frauds(cleaned, join_keys)),
            join_keys,
            "cnt_transactions",
        )
        return cast_percent_to_float(
            score(with_hour(risk_lookup.join_to(cleaned)), self.model)
        ).selectExpr(*PREDICTION_FIELDS)

    def _publish(self, predictions: DataFrame, output_batch_id: int) -> None:
        """Publish predictions. Micro-batch n uses output batch id 2n, reserving 2n + 1 for a subsequent ``finish``."""
        self.output.write(predictions, output_batch_id)
        if self.topic is not None:
            stored = self.output.read([output_batch_id]).drop("batch", "tx_fraud")
            self.topic.send(as_keyed_json(stored, "transaction_id"), output_batch_id)


def read_predictions(output: BatchLog) -> DataFrame:
    """Read all predictions published by a ``PollScorer``."""
    return output.read(empty_schema=to_ddl(PREDICTION_FIELDS)).drop("batch")
