"""Tests for exact and approximate ROC metrics, using brute-force pairwise AUC as the reference."""

import math
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.classification import Bootstrap, find_best_threshold
from sparkrisk.plans import evaluation, evaluation_sql
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    pairwise_auc,
    pooled_t_test,
    to_sorted_rows,
)


def margins_by_model(data_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the margins of the positive (fraud) and negative (non-fraud) rows for each model."""
    margins_df = query_duckdb(
        data_dir,
        f"SELECT model_id, tx_fraud, margin FROM ({evaluation_sql.LABELLED_MARGINS})",
    ).to_pandas()
    return {
        model_id: tuple(
            group.margin[group.tx_fraud == label].to_numpy() for label in (1, 0)
        )
        for model_id, group in margins_df.groupby("model_id")
    }


def serving_model_margins(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    margins = margins_by_model(data_dir)
    return margins[max(margins)]


def test_exact_auc_matches_pairwise_auc(spark, odd):
    actual = dict(evaluation.roc_auc(spark, odd).select("model_id", "auc").collect())
    assert actual == pytest.approx(
        {
            model: pairwise_auc(*margins)
            for model, margins in margins_by_model(odd).items()
        }
    )


def test_compact_roc_curve_approximates_exact_curve(spark, data_dir):
    positives, negatives = serving_model_margins(data_dir)
    curve = (
        evaluation.roc_curve_compact(spark, data_dir)
        .toPandas()
        .sort_values("threshold", ascending=False)
    )
    assert curve.threshold.is_unique and len(curve) <= 1_001
    assert (curve.fpr.iloc[-1], curve.tpr.iloc[-1]) == (1, 1)
    for rates, margins in ((curve.tpr, positives), (curve.fpr, negatives)):
        assert rates.is_monotonic_increasing
        assert list(rates) == pytest.approx(
            [np.mean(margins >= threshold) for threshold in curve.threshold], abs=0.002
        )
    assert np.trapezoid([0, *curve.tpr], [0, *curve.fpr]) == pytest.approx(
        pairwise_auc(positives, negatives), abs=0.005
    )


@pytest.mark.parametrize(
    "limit", [Fraction(0), Fraction(1, 20), Fraction(1, 3), Fraction(1)]
)
def test_best_threshold_maximizes_f1_within_fpr_limit(spark, limit):
    rng = Random(2)
    rows = [
        (1, round(rng.gauss(label, 1), 2), label)
        for label in rng.choices([0, 0, 0, 1], k=1_500)
    ]
    rows.append((1, 9.0, 1))
    positives, negatives = (
        np.array([margin for _, margin, label in rows if label == target])
        for target in (1, 0)
    )
    candidates = [
        (
            int((positives >= threshold).sum()),
            int((negatives >= threshold).sum()),
            threshold,
        )
        for threshold in np.union1d(positives, negatives)
    ]
    expected = max(
        (2 * tp / (tp + fp + len(positives)), threshold, tp, fp)
        for tp, fp, threshold in candidates
        if fp <= limit * len(negatives)
    )

    [actual] = find_best_threshold(
        create_local_dataframe(spark, rows, "k int, margin double, tx_fraud int"),
        ["k"],
        limit,
    ).collect()
    assert (
        actual.f1,
        math.log(actual.threshold / (1 - actual.threshold)),
        actual.tp,
        actual.fp,
    ) == pytest.approx(expected)


def test_bootstrap_replicates_are_deterministic_and_close_to_full_auc(spark, data_dir):
    positives, negatives = serving_model_margins(data_dir)
    result = evaluation.bootstrap_auc(spark, data_dir)
    replicates = result.collect()
    assert [row.replicate for row in replicates] == [1, 2, 3, 4, 5]
    assert len({row.auc for row in replicates}) == 5
    for row in replicates:
        assert row.full_auc == pytest.approx(pairwise_auc(positives, negatives))
        assert row.auc_mean == pytest.approx(
            np.mean([replicate.auc for replicate in replicates])
        )
        assert row.auc == pytest.approx(row.full_auc, abs=1.5 / math.sqrt(row.n_fraud))
        for n_sampled, margins in ((row.n_fraud, positives), (row.n_good, negatives)):
            assert n_sampled == pytest.approx(
                0.2 * len(margins), abs=4 * math.sqrt(0.2 * len(margins))
            )
    assert_same_rows(evaluation.bootstrap_auc(spark, data_dir), result)


def test_bootstrap_auc_distribution_matches_row_level_resampling(spark, tiny):
    positives, negatives = serving_model_margins(tiny)
    rng = np.random.default_rng(0)
    expected_aucs = [
        pairwise_auc(
            rng.choice(positives, len(positives)), rng.choice(negatives, len(negatives))
        )
        for _ in range(300)
    ]
    aucs = (
        evaluation.bootstrap_auc(spark, tiny, Bootstrap(replicates=300, fraction=1.0))
        .toPandas()
        .auc
    )
    assert aucs.mean() == pytest.approx(np.mean(expected_aucs), abs=0.01)
    assert aucs.std() == pytest.approx(np.std(expected_aucs), rel=0.2)


def test_latest_model_is_compared_with_each_previous_model(spark, data_dir):
    margins = margins_by_model(data_dir)
    comparisons = evaluation.compare_saved_models(spark, data_dir).collect()
    assert sorted(row.model_id for row in comparisons) == sorted(margins)[:-1]
    for row in comparisons:
        assert (row.challenger_id, row.challenger_aucs) == (
            max(margins),
            comparisons[0].challenger_aucs,
        )
        for model_id, aucs in (
            (row.model_id, row.aucs),
            (row.challenger_id, row.challenger_aucs),
        ):
            positives, negatives = margins[model_id]
            assert aucs == pytest.approx(
                [pairwise_auc(positives, negatives)] * 5,
                abs=3 / math.sqrt(len(positives)),
            )
        assert row.p_value == pytest.approx(
            pooled_t_test(row.aucs, row.challenger_aucs), abs=1e-8
        )
        assert row.challenger_wins == (
            row.p_value < 0.05 and np.mean(row.challenger_aucs) > np.mean(row.aucs)
        )


def test_empty_input_produces_no_estimates(spark, empty):
    assert evaluation.roc_curve_compact(spark, empty).isEmpty()
    assert to_sorted_rows(evaluation.bootstrap_auc(spark, empty)) == [
        (n, 0, 0, None, None, None) for n in range(1, 6)
    ]
    comparisons = evaluation.compare_saved_models(spark, empty).select(
        "aucs", "p_value", "challenger_wins"
    )
    assert comparisons.collect() == [([None] * 5, None, False)] * 3
