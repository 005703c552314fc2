"""Service counters, updated incrementally from an out-of-order request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.frames import collect_aggregates
from sparkrisk.operators.joins import Lookup
from sparkrisk.operators.scoring import LinearModel, score
from sparkrisk.operators.service import mark_resets, parse_valid_requests
from sparkrisk.scratch import checkpoint
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.streaming.journal import BatchJournal

COUNTER_SCHEMA = (
    "pod string, n_answers bigint, zero_total bigint, "
    "last_reset struct<received_at: timestamp, request_id: bigint>, alert_counter bigint"
)

_REQUEST_ORDER_KEY = "struct(received_at, request_id)"


def track_counters(
    requests: DataFrame, model: LinearModel, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the counters of every pod in each micro-batch. Late requests are counted by event time.

    The alert counter is the number of requests since the pod's last reset. While that reset is unchanged, a batch
    only increments it. If a batch contains a newer reset, previously processed requests may fall after it, and
    those are recounted from the journal. A reset older than the pod's last one triggers no journal read.
    """
    journal = BatchJournal(
        requests.sparkSession, f"{table.folder}/_journal", "unix_micros(received_at)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests, _ = journal.record(batch_df, batch_id)
        pod_state = checkpoint(_update_pod_state(new_requests, table, batch_id))
        min_reset_micros = collect_aggregates(
            pod_state.where("has_reset"),
            since="unix_micros(min(last_reset.received_at))",
        )["since"]
        candidates = new_requests.withColumn("is_new", lit(True))
        if (
            previous_requests := journal.earlier(batch_id, min_reset_micros)
        ) is not None:
            candidates = candidates.unionByName(
                previous_requests.withColumn("is_new", lit(False))
            )
        table.publish(_count_since_reset(candidates, pod_state), batch_id)

    scored = mark_resets(score(parse_valid_requests(requests), model))
    counter_inputs = scored.select(
        "pod", "received_at", "request_id", "is_reset", "prediction"
    )
    return counter_inputs.writeStream.foreachBatch(process_batch)


def _update_pod_state(
    new_requests: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Return the updated totals, last reset and carried-over alert count for each pod in the batch."""
    batch_stats = new_requests.groupBy("pod").agg(
        expr("count(1) AS new_answers"),
        expr("count_if(prediction = 0) AS new_zeros"),
        expr(f"max(if(is_reset, {_REQUEST_ORDER_KEY}, NULL)) AS new_reset"),
    )
    return (
        batch_stats.join(
            table.read(batch_id - 1, empty_schema=COUNTER_SCHEMA), "pod", "left"
        )
        .selectExpr(
            "*", "NOT greatest(last_reset, new_reset) <=> last_reset AS has_reset"
        )
        .selectExpr(
            "pod",
            "coalesce(n_answers, 0) + new_answers AS n_answers",
            "coalesce(zero_total, 0) + new_zeros AS zero_total",
            "greatest(last_reset, new_reset) AS last_reset",
            "has_reset",
            "if(has_reset, 0, coalesce(alert_counter, 0)) AS standing",
        )
    )


def _count_since_reset(candidates: DataFrame, pod_state: DataFrame) -> DataFrame:
    count_condition = f"(is_new OR has_reset) AND (last_reset IS NULL OR {_REQUEST_ORDER_KEY} > last_reset)"
    return (
        Lookup.of_stored(pod_state, ["pod"])
        .join_to(candidates, "inner")
        .groupBy(*pod_state.columns)
        .agg(expr(f"standing + count_if({count_condition}) AS alert_counter"))
        .drop("has_reset", "standing")
    )
