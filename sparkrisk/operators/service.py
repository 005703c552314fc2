"""Batch reconstruction of the scoring service's requests and counters from its request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from sparkrisk.functions.fields import (
    parse_json_object,
    parse_text,
    extract_canonical_json_values,
)
from sparkrisk.functions.json_members import extract_first_tokens, unquote_token
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.ordered import max_before, running_sum, with_running_aggregates
from sparkrisk.operators.risk import FRAUD_PERCENT_COLUMN
from sparkrisk.operators.rows import with_columns_no_pushdown

REQUEST_FIELDS = {
    "terminal_id": "bigint",
    "hour_tx_datetime": "double",
    "tx_amount": "double",
    FRAUD_PERCENT_COLUMN: "double",
}

# A request for this terminal resets the receiving process's alert counter to zero.
RESET_TERMINAL_ID = 13

_NOT_JSON_OBJECT_ERROR = "the body is not a JSON object"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``request_body`` with ``valid``, the four parsed request fields and ``error``.

    A body is valid if it is a JSON object with all four fields as numbers, quoted or not. Ranges aren't validated.
    An invalid request has null fields and an error message describing the cause.
    """
    parse_json_expr = parse_json_object("request_body", REQUEST_FIELDS, "string")
    bodies = requests.selectExpr(
        "*",
        f"{extract_canonical_json_values('request_body', REQUEST_FIELDS)} AS _usual",
    )
    bodies = bodies.selectExpr(
        "*", f"if(_usual IS NULL, {parse_json_expr}, NULL) AS _body"
    )
    members_expr = f"""CASE
        WHEN _usual IS NOT NULL THEN _usual
        WHEN _body IS NOT NULL THEN array({', '.join(f'_body.{name}' for name in REQUEST_FIELDS)})
        ELSE transform({extract_first_tokens('request_body', REQUEST_FIELDS)}, found -> {unquote_token('found')})
    END"""
    bodies = bodies.selectExpr("*", f"{members_expr} AS _members")
    field_exprs = {
        name: parse_text(f"_members[{index}]", sql_type, vouched="_usual IS NOT NULL")
        for index, (name, sql_type) in enumerate(REQUEST_FIELDS.items())
    }
    invalid_fields = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUEST_FIELDS
    )
    error_expr = f"""CASE
        WHEN NOT _is_object THEN '{_NOT_JSON_OBJECT_ERROR}'
        WHEN NOT valid THEN concat('missing or not a number of the right kind: ', concat_ws(', ', {invalid_fields}))
    END"""
    return (
        with_columns_no_pushdown(
            bodies, {"_is_object": "_members IS NOT NULL", **field_exprs}
        )
        .selectExpr(
            "*",
            " AND ".join(f"{name} IS NOT NULL" for name in REQUEST_FIELDS)
            + " AS valid",
        )
        .selectExpr(
            *(name for name in requests.columns if name != "request_body"),
            "valid",
            *(f"if(valid, {name}, NULL) AS {name}" for name in REQUEST_FIELDS),
            f"{error_expr} AS error",
        )
    )


def parse_valid_requests(requests: DataFrame) -> DataFrame:
    """Return only the valid requests, with their four fields parsed."""
    return parse_requests(requests).where("valid").drop("valid", "error")


def mark_resets(valid_requests: DataFrame) -> DataFrame:
    """Add ``is_reset``, which flags requests for ``RESET_TERMINAL_ID``."""
    return valid_requests.selectExpr(
        "*", f"terminal_id = {RESET_TERMINAL_ID} AS is_reset"
    )


def count_outcomes(parsed_requests: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Count total requests, valid requests and errors by cause, and compute ``error_share``, per pod and interval."""
    return parsed_requests.groupBy("pod", _interval_start(interval_seconds)).agg(
        expr("count(1) AS n_requests"),
        expr("count_if(valid) AS n_answered"),
        expr(f"count_if(error = '{_NOT_JSON_OBJECT_ERROR}') AS n_not_json"),
        expr(f"count_if(error != '{_NOT_JSON_OBJECT_ERROR}') AS n_bad_field"),
        expr("count(error) / count(1) AS error_share"),
    )


def count_zero_predictions(
    scored_requests: DataFrame, interval_seconds: int = 10
) -> DataFrame:
    """Count responses and non-fraud predictions (``n_zero``) per pod and interval, with a running total of ``n_zero``."""
    interval_counts = scored_requests.groupBy(
        "pod", _interval_start(interval_seconds)
    ).agg(expr("count(1) AS n_answers"), expr("count_if(prediction = 0) AS n_zero"))
    return with_running_aggregates(
        interval_counts,
        ["pod"],
        ["interval_start"],
        {"zero_total": running_sum("n_zero")},
    )


def with_alert_counter(valid_requests: DataFrame) -> DataFrame:
    """Compute each request's ``alert_counter``: the number of requests its pod has received since the last reset.

    ``spell`` is a session id shared by a pod's requests up to and including the next reset.
    """
    columns = ["request_id", "pod", "received_at", "is_reset"]
    numbered = with_running_aggregates(
        mark_resets(valid_requests).select(columns),
        ["pod"],
        ["received_at", "request_id"],
        {"position": running_sum("1")},
        {"last_reset": max_before("if(is_reset, position, NULL)")},
    )
    sessionized = numbered.selectExpr("*", "coalesce(last_reset, 0) AS spell")
    return sessionized.selectExpr(
        *columns, "if(is_reset, 0, position - spell) AS alert_counter", "spell"
    )


def find_alert_episodes(counters: DataFrame, threshold: int) -> DataFrame:
    """Return the sessions from ``with_alert_counter`` that reached the threshold. ``resolved_at`` is null until reset."""
    return (
        counters.groupBy("pod", "spell")
        .agg(
            F.min(when(col("alert_counter") >= threshold, col("received_at"))).alias(
                "fired_at"
            ),
            F.max(when(col("is_reset"), col("received_at"))).alias("resolved_at"),
            F.max("alert_counter").alias("peak"),
        )
        .where("fired_at IS NOT NULL")
        .drop("spell")
    )


def evaluate_alert_rules(scored_requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Emit a row each time a request increments one of its pod's counters to a rule's ``threshold``.

    The counters are ``alert_counter`` and ``zero_answered``. Both increment by one, so an equi-join is
    sufficient. A rule with an unknown counter name or a non-positive threshold never fires.
    """
    request_columns = ["pod", "request_id", "received_at"]
    zero_predictions = scored_requests.where("prediction = 0").select(request_columns)
    zero_predictions = with_running_aggregates(
        zero_predictions,
        ["pod"],
        ["received_at", "request_id"],
        {"threshold": running_sum("1")},
    )
    counter_values = zero_predictions.selectExpr(
        "*", "'zero_answered' AS counter_name"
    ).union(
        with_alert_counter(scored_requests).selectExpr(
            *request_columns, "alert_counter", "'alert_counter'"
        )
    )
    alerts = lookup_join(
        counter_values,
        rules.where("threshold > 0"),
        ["counter_name", "threshold"],
        "inner",
    )
    return alerts.selectExpr(
        "rule_id",
        "counter_name",
        "threshold",
        "pod",
        "request_id",
        "received_at AS fired_at",
    )


def _interval_start(interval_seconds: int) -> Column:
    micros = "unix_micros(received_at)"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {interval_seconds * 1_000_000})) AS interval_start"
    )
