"""Compute the scoring service's responses and counters from its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.jobs.scoring import answer_requests
from sparkrisk.operators import service
from sparkrisk.operators.scoring import score
from sparkrisk.plans.inputs import read_request_log
from sparkrisk.scratch import store
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.tables import read_table
from sparkrisk.streaming.counters import track_counters
from sparkrisk.streaming.runner import TableReplay

# An alert fires once a pod has scored this many requests since its last counter reset.
ALERT_THRESHOLD = 100


def score_requests(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Score requests with the active model; invalid requests get an error response instead of failing the job."""
    return answer_requests(
        read_request_log(spark, data_dir),
        ModelStore(spark, data_dir).in_service(model_id),
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and rejected requests per pod and minute, with rejections broken down by reason."""
    return service.count_outcomes(
        service.parse_requests(read_request_log(spark, data_dir))
    )


def zero_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-fraud predictions per pod in ten-second windows, with a running total."""
    valid_df = service.parse_valid_requests(read_request_log(spark, data_dir))
    return service.count_zero_predictions(
        score(valid_df, ModelStore(spark, data_dir).in_service())
    )


def count_since_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pod's alert counter after every valid request."""
    return service.with_alert_counter(
        service.parse_valid_requests(read_request_log(spark, data_dir))
    ).drop("spell")


def alert_episodes(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return when each pod's alert counter reached the threshold, its peak value, and when it was reset."""
    return service.find_alert_episodes(
        service.with_alert_counter(
            service.parse_valid_requests(read_request_log(spark, data_dir))
        ),
        threshold,
    )


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules per pod and return each alert with the request that triggered it."""
    scored_df = score(
        service.parse_valid_requests(read_request_log(spark, data_dir)),
        ModelStore(spark, data_dir).in_service(),
    )
    scored_df = store(
        scored_df.select(
            "pod", "request_id", "received_at", "terminal_id", "prediction"
        )
    )
    return service.evaluate_alert_rules(
        scored_df, read_table(spark, data_dir, "alert_rules")
    )


def stream_service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests in log order, incrementally updating each pod's non-fraud and alert counters."""
    replay = TableReplay(read_table(spark, data_dir, "scoring_requests"), "request_id")
    table = KeyedTable(spark, f"{replay.folder}/counters", ["pod"])
    replay.run(
        track_counters(replay.stream, ModelStore(spark, data_dir).in_service(), table)
    )
    last_reset_expr = "last_reset.received_at AS last_reset_at"
    return table.read().selectExpr(
        "pod", "n_answers", "zero_total", last_reset_expr, "alert_counter"
    )
