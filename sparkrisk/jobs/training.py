"""Jobs that build training sets and train, evaluate and promote the fraud classifier."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from sparkrisk.frames import create_local_dataframe, collect_aggregates
from sparkrisk.operators import classification, experiments, sampling
from sparkrisk.operators.classification import Bootstrap
from sparkrisk.operators.cleaning import IS_USABLE, clean_lines_keep_last, filter_usable
from sparkrisk.operators.fraud_model import (
    TRAINING_COLUMNS,
    FitSettings,
    TrainingSet,
    as_linear_model,
)
from sparkrisk.operators.joins import Lookup
from sparkrisk.operators.risk import (
    FEATURES,
    count_frauds,
    risk_by_terminal,
    risk_from_counts,
    build_risk_lookup,
    with_lookup_features,
    with_in_sample_features,
)
from sparkrisk.operators.scaling import (
    SCALED_COLUMNS,
    compute_feature_ranges,
    min_max_scale,
)
from sparkrisk.operators.scoring import LinearModel, score
from sparkrisk.scratch import checkpoint, store
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog

EXPERIMENT = "fraud_classifier"
TEST_FRACTION = 0.2
SPLIT_SEED = 42

_SUMMARY_SCHEMA = (
    "n_rows bigint, train_accuracy double, train_auc double, bootstrap_aucs array<double>, auc_mean double, "
    "best_run_id bigint, p_value double, promoted boolean, run_id bigint"
)

_log = logging.getLogger(__name__)


class _Evaluation(NamedTuple):
    n_rows: int
    train_accuracy: float
    train_auc: float
    bootstrap_aucs: list[float | None]


def build_training_set(lines: DataFrame, folder: str) -> DataFrame:
    """Clean, balance and scale raw lines into ``folder/rows``, saving the scaling ranges to ``folder/ranges`` for reuse."""
    required_columns = [
        "file_name",
        "transaction_id",
        "tx_datetime",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    ]
    transactions = store(
        filter_usable(clean_lines_keep_last(lines)).select(required_columns)
    )
    # With no fraud rows, no terminal has a fraud percentage, so the training set is empty regardless of the factor.
    factor = sampling.count_classes(transactions).first().factor or 1
    labelled = sampling.filter_labelled(with_in_sample_features(transactions))
    scaled = min_max_scale(
        labelled, store(compute_feature_ranges(labelled), f"{folder}/ranges")
    )
    balanced = sampling.oversample(scaled, factor).selectExpr(
        "file_name",
        "transaction_id",
        "int(copy_no) AS copy_no",
        "int(tx_fraud) AS tx_fraud",
        *SCALED_COLUMNS,
    )
    return store(balanced, f"{folder}/rows")


def fit_on_full_dataset(
    transactions: DataFrame, settings: FitSettings = FitSettings()
) -> PipelineModel:
    """Fit the classifier on all usable transactions, with class balancing and no holdout set."""
    balanced, _ = _build_balanced_features(transactions)
    return TrainingSet(store(balanced.select(TRAINING_COLUMNS))).fit(settings)


def fit_and_score_holdout(
    transactions: DataFrame, settings: FitSettings, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split the data, fit terminal risk, class weights, scaling and the model on the train split, and score both splits."""
    labelled = sampling.filter_labelled(filter_usable(transactions)).dropna(
        subset=["terminal_id", "tx_datetime"]
    )
    split_df = sampling.assign_split(labelled, ["transaction_id"], TEST_FRACTION, seed)
    train_df = split_df.where("side = 'train'")
    risk_lookup = build_risk_lookup(risk_by_terminal(train_df))
    balanced = sampling.with_sample_weights(
        with_lookup_features(train_df, risk_lookup),
        sampling.compute_balancing_factor(train_df),
    )
    pipeline = TrainingSet(store(balanced.select(TRAINING_COLUMNS))).fit(settings)
    return score(with_lookup_features(split_df, risk_lookup), as_linear_model(pipeline))


def train_and_promote(
    transactions: DataFrame,
    models: ModelStore,
    log: RunLog,
    past_metrics: DataFrame | None = None,
    settings: FitSettings = FitSettings(),
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Train a classifier and promote it if it significantly outperforms the best previous run.

    Previous runs are the non-failed runs in the log plus those in ``past_metrics``, an external metrics table.
    Metrics are logged after the comparison, so the run is never compared with itself, and before publishing, so every
    served model has logged metrics. The pipeline is saved whether or not it is promoted. Returns a one-row summary.

    Rows are split after oversampling, so copies of a fraud row leak across splits and the AUCs are optimistic. They
    are comparable with previous runs; use ``fit_and_score_holdout`` to estimate performance on unseen data.
    """
    logged_metrics = log.metrics().join(
        log.runs().where("run_status = 'FAILED'"), "run_id", "left_anti"
    )
    with log.run(EXPERIMENT, {**asdict(settings), **asdict(bootstrap)}) as run:
        balanced, n_input = _build_balanced_features(transactions)
        run.add_input(n_input)
        split_df = sampling.split_copies(
            balanced, ["transaction_id", *FEATURES], TEST_FRACTION, SPLIT_SEED
        )
        dataset = store(split_df.select(*TRAINING_COLUMNS, "side"))
        pipeline = TrainingSet(dataset, is_fitted="side = 'train'").fit(settings)
        model = as_linear_model(pipeline)
        # Save concurrently with evaluation: saving runs a series of tiny jobs that would otherwise leave the cluster idle.
        with ThreadPoolExecutor(1) as pool:
            save_future = pool.submit(
                models.save_pipeline, _pipeline_name(run.run_id), pipeline
            )
            evaluation = _evaluate(score(dataset, model), bootstrap)
            save_future.result()

        decision = _compare_with_best_run(
            evaluation.bootstrap_aucs,
            (
                logged_metrics
                if past_metrics is None
                else logged_metrics.unionByName(past_metrics)
            ),
        )
        metrics = {
            "train_accuracy": [evaluation.train_accuracy],
            "train_roc_auc": [evaluation.train_auc],
            experiments.SCORE_KEY: evaluation.bootstrap_aucs,
            "roc_auc_mean": [decision.auc_mean],
            "p_value": [decision.p_value],
        }
        run.log_values(metrics)
        if decision.promoted:
            model_id = models.next_id()
            run.log_params(published_model_id=model_id)
            models.publish(model, model_id)
            _log.info("Run %d is now in service as model %d", run.run_id, model_id)
        else:
            _log.info(
                "Run %d isn't significantly better than run %d",
                run.run_id,
                decision.best_run_id,
            )
    return create_local_dataframe(
        log.spark, [(*evaluation, *decision, run.run_id)], _SUMMARY_SCHEMA
    )


def load_run_model(models: ModelStore, run_id: int) -> LinearModel:
    """Load a training run's model from its saved pipeline, whether or not it was promoted."""
    return as_linear_model(models.load_pipeline(_pipeline_name(run_id)))


def _pipeline_name(run_id: int) -> str:
    return f"run-{run_id}"


def _build_balanced_features(transactions: DataFrame) -> tuple[DataFrame, int]:
    """Return the class-balanced training features and the total transaction count.

    Terminal risk, input size and the balancing factor are computed in a single pass. The factor also counts rows
    with missing features.
    """
    flagged = transactions.withColumn("is_usable", expr(IS_USABLE))
    counts = checkpoint(
        count_frauds(
            flagged, ["is_usable", "terminal_id"], cnt_goods="count_if(tx_fraud = 0)"
        )
    )
    class_count_exprs = {
        name: f"sum(if(is_usable, cnt_{name}, 0))" for name in ("goods", "frauds")
    }
    totals = collect_aggregates(
        counts,
        n_terminals="count(1)",
        n_input="sum(cnt_transactions)",
        **class_count_exprs,
    )
    factor = sampling.balancing_factor_from_counts(totals["goods"], totals["frauds"])
    terminal_risk = risk_from_counts(
        counts.where("is_usable").drop("is_usable", "cnt_goods")
    )
    risk_lookup = Lookup.of_at_most(
        totals["n_terminals"],
        terminal_risk,
        ["terminal_id"],
        traffic="cnt_transactions",
    )
    return (
        sampling.with_sample_weights(
            with_in_sample_features(filter_usable(transactions), risk_lookup), factor
        ),
        totals["n_input"],
    )


def _evaluate(scored: DataFrame, bootstrap: Bootstrap) -> _Evaluation:
    """Evaluate the full train split (as replicate 0) and bootstrap resamples of the test split in one ordered scan."""
    train_df, test_df = (
        scored.where(col("side") == split) for split in ("train", "test")
    )
    train_counts = classification.count_by_margin(train_df, [], "copies").selectExpr(
        "0 AS replicate", "*"
    )
    resamples = classification.resample(
        classification.count_by_margin(test_df, [], "copies"), [], bootstrap
    )
    auc_df = classification.compute_roc_auc(
        train_counts.unionByName(resamples), ["replicate"]
    )
    aucs = dict(auc_df.select("replicate", "auc").collect())
    totals = collect_aggregates(
        scored,
        n_rows="sum(copies)",
        n_train="sum(if(side = 'train', copies, 0))",
        n_right="sum(if(side = 'train' AND prediction = tx_fraud, copies, 0))",
    )
    test_aucs = [
        aucs.get(replicate) for replicate in range(1, bootstrap.replicates + 1)
    ]
    return _Evaluation(
        totals["n_rows"], totals["n_right"] / totals["n_train"], aucs[0], test_aucs
    )


def _compare_with_best_run(
    aucs: list[float | None], previous_metrics: DataFrame
) -> Row:
    """Compare AUCs with the best previous run, returning ``auc_mean``, ``best_run_id``, ``p_value`` and ``promoted``."""
    auc_df = create_local_dataframe(
        previous_metrics.sparkSession, [(auc,) for auc in aucs], "auc double"
    )
    scores = auc_df.selectExpr(experiments.score_summary("auc")).scalar()
    best_run = experiments.select_best_runs(
        experiments.summarize_run_scores(previous_metrics), []
    )
    decision = experiments.decide_promotion(best_run.withColumn("scores", scores))
    return decision.selectExpr(
        "scores.mean AS auc_mean", "best.run_id AS best_run_id", "p_value", "promoted"
    ).first()
