"""Evaluation metrics for a fraud classifier, computed from a ``margin`` score and a ``tx_fraud`` label of 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from sparkrisk.functions.draws import is_poisson_zero, poisson, uniform
from sparkrisk.functions.numeric import double, logistic
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.ordered import group_sum, running_sum, with_running_aggregates
from sparkrisk.operators.rows import deduplicate_by_max
from sparkrisk.operators.sketches import (
    RANK_ERROR_MARGIN,
    approx_quantiles_sql,
    quantile_sketch_sql,
    aggregate_sketches,
)

# Customers start to churn when more than this fraction of their legitimate transactions is rejected.
MAX_FALSE_POSITIVE_RATE = Fraction(5, 100)

OUTCOMES = ["tp", "fp", "fn", "tn"]

_F1_SQL = "try_divide(2 * tp, 2 * tp + fp + fn) AS f1"


@dataclass(frozen=True)
class Bootstrap:
    """Settings for ``replicates`` independent samples with replacement, each about ``fraction`` of the input size."""

    replicates: int = 5
    fraction: float = 0.2
    seed: int = 42


def compute_confusion_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and its metrics per key, flagging margins above 0. Undefined metrics are null."""
    counts = scored_df.groupBy(*keys).agg(
        expr("count_if(margin > 0 AND tx_fraud = 1) AS tp"),
        expr("count_if(margin > 0 AND tx_fraud = 0) AS fp"),
        expr("count_if(margin <= 0 AND tx_fraud = 1) AS fn"),
        expr("count_if(margin <= 0 AND tx_fraud = 0) AS tn"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS fraud_precision",
        "try_divide(tp, tp + fn) AS fraud_recall",
        _F1_SQL,
        "try_divide(fp, fp + tn) AS false_reject_rate",
    )


def exceeds_fpr_limit(max_fpr: Fraction = MAX_FALSE_POSITIVE_RATE) -> str:
    """Build a SQL predicate on ``fp`` and ``tn`` for a false positive rate above ``max_fpr``, exact at the boundary."""
    return f"(fp * {max_fpr.denominator} > (fp + tn) * {max_fpr.numerator})"


def count_by_margin(
    scored_df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count ``frauds`` and ``goods`` per key and distinct margin, which is sufficient for rank-based metrics.

    Each row is weighted by the SQL expression ``weight``.
    """
    return scored_df.groupBy(*keys, "margin").agg(
        expr(f"sum(if(tx_fraud = 1, {weight}, 0)) AS frauds"),
        expr(f"sum(if(tx_fraud = 0, {weight}, 0)) AS goods"),
    )


def compute_roc_auc(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_fraud``, ``n_good`` and the exact ``auc`` per key. The AUC is null unless both classes are present.

    The AUC is the fraction of (positive, negative) pairs that the margin ranks correctly, with ties counting half.
    Pairs are never materialized: each positive contributes the cumulative count of negatives ranked below it.
    """
    ranked_df = with_running_aggregates(
        counts, keys, ["margin"], {"goods_through": running_sum("goods")}
    )
    return ranked_df.groupBy(*keys).agg(
        expr("sum(frauds) AS n_fraud"),
        expr("sum(goods) AS n_good"),
        expr(
            "try_divide(sum(frauds * (goods_through - goods / 2)), double(sum(frauds)) * sum(goods)) AS auc"
        ),
    )


def find_best_threshold(
    df: DataFrame, keys: Sequence[str], max_fpr: Fraction = MAX_FALSE_POSITIVE_RATE
) -> DataFrame:
    """Find the probability ``threshold`` per key that maximizes F1 with a false positive rate of at most ``max_fpr``.

    Every distinct margin is evaluated as an inclusive cutoff, and ties go to the highest. A quantile sketch first
    finds a lower bound that is guaranteed to exceed ``max_fpr``. Lower margins are clipped to it, so only the top few
    percent of the rows are shuffled and ranked.
    """
    if (quantile := 1 - float(max_fpr) - RANK_ERROR_MARGIN) > 0:
        lower_bounds = aggregate_sketches(
            df,
            keys,
            _floor=approx_quantiles_sql("if(tx_fraud = 0, margin, NULL)", [quantile])
            + "[0]",
        )
        df = lookup_join(df, lower_bounds, keys).withColumn(
            "margin", greatest("margin", "_floor")
        )
    aggregates = {
        "frauds_through": running_sum("frauds"),
        "goods_through": running_sum("goods"),
        "n_fraud": group_sum("frauds"),
        "n_good": group_sum("goods"),
    }
    candidates = (
        with_running_aggregates(count_by_margin(df, keys), keys, ["margin"], aggregates)
        .selectExpr("*", "frauds_through - frauds AS fn", "goods_through - goods AS tn")
        .selectExpr(
            *keys, "margin", "n_fraud - fn AS tp", "n_good - tn AS fp", "fn", "tn"
        )
        .where(f"NOT {exceeds_fpr_limit(max_fpr)}")
        .selectExpr("*", _F1_SQL)
    )
    best_df = deduplicate_by_max(candidates, keys, ["f1", "margin"])
    return best_df.selectExpr(
        *keys, f"{logistic('margin')} AS threshold", *OUTCOMES, "f1"
    )


def resample(
    counts: DataFrame, keys: Sequence[str], bootstrap: Bootstrap, original: bool = False
) -> DataFrame:
    """Bootstrap the margin counts, numbering ``replicate`` from 1. If ``original`` is set, include the input as 0.

    A Poisson bootstrap gives each row a Poisson weight, and a sum of independent Poisson variables is also Poisson.
    One draw per margin and class is therefore enough, and duplicate rows don't need unique ids.
    """
    replicates = f"explode(sequence({0 if original else 1}, {bootstrap.replicates})) AS replicate"
    uniform_exprs = []
    keep_conditions = ["replicate = 0"]
    count_exprs = []
    for label, name in enumerate(("goods", "frauds")):
        mean = f"({double(bootstrap.fraction)} * {name})"
        uniform_col = f"{name}_luck"
        uniform_exprs.append(
            f"{uniform([*keys, 'margin', 'replicate', str(label)], bootstrap.seed)} AS {uniform_col}"
        )
        keep_conditions.append(
            f"({name} > 0 AND NOT {is_poisson_zero(mean, uniform_col)})"
        )
        count_exprs.append(
            f"if(replicate = 0, {name}, {poisson(mean, uniform_col)}) AS {name}"
        )
    return (
        counts.selectExpr("*", replicates)
        .selectExpr("*", *uniform_exprs)
        .where(" OR ".join(keep_conditions))
        .selectExpr(*keys, "replicate", "margin", *count_exprs)
    )


def approximate_roc_curve(scored_df: DataFrame, n_points: int = 500) -> DataFrame:
    """Return up to ``2 * n_points + 1`` rows of ``threshold``, ``fpr`` and ``tpr``, or no rows if a class is missing.

    Each class is summarized by a quantile sketch, so the curve takes one pass and no sort.
    """
    positives, negatives = (
        quantile_sketch_sql(f"if(tx_fraud = {label}, margin, NULL)", n_points)
        for label in (1, 0)
    )
    sketches = aggregate_sketches(
        scored_df, [], frauds=positives, goods=negatives, lowest="min(margin)"
    )
    thresholds = (
        "explode(array_distinct(concat(frauds, goods, array(lowest)))) AS threshold"
    )
    return sketches.selectExpr("*", thresholds).selectExpr(
        "threshold",
        f"size(filter(goods, margin -> margin >= threshold)) / {n_points} AS fpr",
        f"size(filter(frauds, margin -> margin >= threshold)) / {n_points} AS tpr",
    )
