"""Test queries on small datasets against hand-calculated results. The request bodies are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from sparkrisk.jobs.scoring import REVERSAL_SCHEMA
from sparkrisk.plans import (
    evaluation,
    experiments,
    features,
    quality,
    service,
    transactions,
)
from tests.compare import to_sorted_rows, format_schema
from tests.odd_tables import BASE_TIME, NAN, write_tables

# Model 1 flags amounts above 10. Model 2, the active model, flags amounts above 50.
MODELS = [
    (1, BASE_TIME, -10.0, 0.0, 0.0, 1.0, 0.0),
    (2, BASE_TIME, -50.0, 0.0, 0.0, 1.0, 0.0),
]


def at(seconds: int) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_transaction(
    transaction_id: int | None,
    day: int,
    terminal: int,
    amount: float,
    label: int,
    scenario: int = 0,
) -> tuple:
    return (
        transaction_id,
        BASE_TIME + timedelta(days=day),
        1,
        terminal,
        amount,
        0,
        0,
        label,
        scenario,
    )


def make_request(
    request_id: int, seconds: int, pod: str, terminal: int, amount: object
) -> tuple:
    body = {
        "terminal_id": terminal,
        "hour_tx_datetime": 1,
        "tx_amount": amount,
        "percent_fraud_on_terminal": 0,
    }
    return request_id, at(seconds), pod, json.dumps(body)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        saved_models=MODELS,
        card_transactions=[
            make_transaction(1, 0, terminal=7, amount=5.0, label=0),
            make_transaction(1, 0, terminal=7, amount=5.0, label=0),
            make_transaction(2, 0, terminal=7, amount=11.0, label=1, scenario=1),
            make_transaction(None, 0, terminal=8, amount=20.0, label=0),
            make_transaction(3, 1, terminal=7, amount=60.0, label=1, scenario=1),
            make_transaction(4, 1, terminal=7, amount=5.0, label=1, scenario=2),
            make_transaction(5, 1, terminal=7, amount=NAN, label=1, scenario=3),
        ],
        scoring_requests=[
            make_request(1, 0, "a", terminal=1, amount=5),
            make_request(2, 9, "a", terminal=1, amount=99),
            make_request(3, 10, "a", terminal=1, amount=5),
            make_request(4, 30, "a", terminal=1, amount=99),
            make_request(5, 20, "a", terminal=13, amount=5),
            make_request(6, 61, "a", terminal=1, amount=99),
            make_request(7, 0, "b", terminal=1, amount="much"),
            (8, at(1), "b", "{cut off"),
            make_request(9, 2, "b", terminal=1, amount=5),
        ],
        alert_rules=[
            (1, "alert_counter", 2),
            (2, "zero_answered", 3),
            (3, "alert_counter", 0),
            (4, "other", 1),
        ],
        model_runs=[
            (
                1,
                9,
                "",
                "FINISHED",
                BASE_TIME,
                BASE_TIME,
                [("reg_param", "0.2"), ("reg_param", "0.9"), ("memo", "x")],
            ),
            (2, 9, "", "FAILED", BASE_TIME, None, None),
        ],
        run_metrics=[
            (1, "train_accuracy", 0.9, 0, at(5)),
            (1, "train_accuracy", 0.7, 1, at(0)),
            (1, "train_accuracy", NAN, 2, at(9)),
            (3, "train_accuracy", 1.0, 0, at(0)),
        ],
        order_items=[
            (1, 5, at(0), at(0), 1, 8.0, ""),
            (2, 5, at(0), at(9), 2, 16.0, ""),
        ],
        feature_requests=[
            (1, 5, at(-1), 0.5),
            (2, 5, at(86_400), 0.25),
            (3, 5, at(86_401), 0.5),
        ],
        rental_hours=[
            (
                hour,
                1,
                date(2011, 1, 1),
                hour,
                1,
                1,
                6,
                0,
                0,
                1,
                0.1,
                0.1,
                0.1,
                0.1,
                actual,
                forecast,
            )
            for hour, (actual, forecast) in enumerate(
                [(10, 13.0), (20, 16.0), (30, NAN)]
            )
        ],
    )


def test_cleaning_funnel(spark, tables):
    expected = [(date(2024, 3, 1), 4, 3, 2, 1 / 2), (date(2024, 3, 2), 3, 2, 2, 2 / 3)]
    assert to_sorted_rows(transactions.cleaning_funnel(spark, tables)) == expected


def test_terminal_risk(spark, tables):
    assert to_sorted_rows(transactions.terminal_risk(spark, tables)) == [
        (7, 5, 3, 60.0),
        (8, 1, None, None),
    ]


def test_recall_by_scenario(spark, tables):
    expected = [
        (1, 1, 2, 2, 1.0),
        (1, 2, 1, 0, 0.0),
        (2, 1, 2, 1, 0.5),
        (2, 2, 1, 0, 0.0),
    ]
    assert to_sorted_rows(evaluation.recall_by_scenario(spark, tables)) == expected


def test_roc_auc_gives_ties_half_credit(spark, tables):
    assert to_sorted_rows(evaluation.roc_auc(spark, tables)) == [
        (1, 3, 2, 5 / 6),
        (2, 3, 2, 5 / 6),
    ]


def test_rollback_flags_amounts_between_model_thresholds(spark, tables):
    expected = (
        2,
        BASE_TIME,
        1,
        7,
        11.0,
        2,
        1,
        "flagged",
        pytest.approx(1 / (1 + math.exp(-1))),
    )
    assert to_sorted_rows(evaluation.roll_back_model(spark, tables)) == [expected]


def test_rollback_with_single_model_returns_no_rows(spark, tmp_path):
    result_df = evaluation.roll_back_model(
        spark, write_tables(tmp_path, saved_models=MODELS[:1])
    )
    assert (result_df.collect(), format_schema(result_df)) == ([], REVERSAL_SCHEMA)


def test_request_outcomes(spark, tables):
    expected = [
        ("a", at(0), 5, 5, 0, 0, 0.0),
        ("a", at(60), 1, 1, 0, 0, 0.0),
        ("b", at(0), 3, 1, 1, 1, 2 / 3),
    ]
    assert to_sorted_rows(service.request_outcomes(spark, tables)) == expected


def test_zero_answers(spark, tables):
    assert to_sorted_rows(service.zero_answers(spark, tables)) == [
        ("a", at(0), 2, 1, 1),
        ("a", at(10), 1, 1, 2),
        ("a", at(20), 1, 1, 3),
        ("a", at(30), 1, 0, 3),
        ("a", at(60), 1, 0, 3),
        ("b", at(0), 1, 1, 1),
    ]


def test_alert_episodes(spark, tables):
    expected = [("a", at(9), at(20), 3), ("a", at(61), None, 2)]
    assert (
        to_sorted_rows(service.alert_episodes(spark, tables, threshold=2)) == expected
    )


def test_alerts_by_rule(spark, tables):
    assert to_sorted_rows(service.alerts_by_rule(spark, tables)) == [
        (1, "alert_counter", 2, "a", 2, at(9)),
        (1, "alert_counter", 2, "a", 6, at(61)),
        (2, "zero_answered", 3, "a", 5, at(20)),
    ]


def test_run_overview(spark, tables):
    expected = [
        (1, 9, "FINISHED", "0.2", None, 0.7, None, 3),
        (2, 9, "FAILED", None, None, None, None, 0),
    ]
    assert to_sorted_rows(experiments.run_overview(spark, tables)) == expected


def test_historical_features_use_corrected_order_with_one_day_ttl(spark, tables):
    actual = [
        row[4:] for row in to_sorted_rows(features.historical_features(spark, tables))
    ]
    assert actual == [(None, None, None), (2, 16.0, 12.0), (None, None, None)]


def test_regression_quality(spark, tables):
    expected_metrics = (
        2,
        -0.5,
        3.5,
        25.0,
        math.sqrt(12.5),
        0.5,
        4.0,
        math.sqrt(24.5),
        math.sqrt(0.5),
        math.sqrt(50),
    )
    [(period, *actual_metrics)] = to_sorted_rows(
        quality.regression_quality(spark, tables)
    )
    assert (period, actual_metrics) == ("reference", pytest.approx(expected_metrics))
