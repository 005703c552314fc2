"""Cross-validated tuning of the fraud classifier's regularization parameters."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators import classification, sampling
from sparkrisk.operators.cleaning import filter_usable
from sparkrisk.operators.fraud_model import (
    TRAINING_COLUMNS,
    FitSettings,
    TrainingSet,
    as_linear_model,
)
from sparkrisk.operators.risk import (
    count_frauds,
    merge_counts,
    build_risk_lookup,
    with_lookup_features,
)
from sparkrisk.operators.scoring import models_to_dataframe, score_with_models
from sparkrisk.scratch import checkpoint, store
from sparkrisk.sources.run_log import RunLog

EXPERIMENT = "fraud_classifier_tuning"

_CONCURRENT_FITS = 4
_RESULT_SCHEMA = "reg_param double, elastic_net double, fold int, n_rows bigint, auc double, chosen boolean"


def build_param_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> list[FitSettings]:
    """Return every combination of regularization strength and elastic net ratio, configured to fit to convergence."""
    return [
        FitSettings(500, reg_param, l1_ratio, tolerance=1e-12)
        for reg_param in reg_params
        for l1_ratio in elastic_nets
    ]


def cross_validate(
    transactions: DataFrame,
    candidates: Sequence[FitSettings],
    log: RunLog,
    n_folds: int = 3,
) -> DataFrame:
    """Evaluate every candidate on every fold, and log the one with the highest mean ROC AUC as a run.

    Folds are assigned by transaction ID, so duplicates stay in the same fold. Terminal risk, class weights and the
    model are fitted on the training folds only. Returns one row per candidate and fold; ``auc`` is null if the
    training or validation split is missing a class.
    """
    with log.run(
        EXPERIMENT, {"n_candidates": len(candidates), "n_folds": n_folds}
    ) as run:
        required_columns = ["terminal_id", "tx_datetime", "tx_amount", "tx_fraud"]
        fold_expr = f"int(pmod(transaction_id, {n_folds})) AS fold"
        dataset = sampling.filter_labelled(filter_usable(transactions)).selectExpr(
            fold_expr, *required_columns
        )
        dataset = store(dataset.dropna())
        counts = checkpoint(count_frauds(dataset, ["fold", "terminal_id"]))
        fold_totals = (
            counts.groupBy("fold").sum("cnt_transactions", "cnt_frauds").collect()
        )

        scored_folds = []
        for fold in range(n_folds):
            n_rows, n_fraud = (
                sum(row[column] for row in fold_totals if row.fold != fold)
                for column in (1, 2)
            )
            if candidates and 0 < n_fraud < n_rows:
                factor = sampling.balancing_factor_from_counts(
                    n_rows - n_fraud, n_fraud
                )
                scored_folds.append(
                    _score_fold(dataset, counts, fold, factor, candidates)
                )
        aucs = _compute_fold_aucs(scored_folds)

        candidate_aucs = {
            index: [auc for key, auc in aucs.items() if key[0] == index]
            for index in range(len(candidates))
        }
        mean_aucs = {
            index: fmean(values) for index, values in candidate_aucs.items() if values
        }
        if (best_index := max(mean_aucs, key=mean_aucs.get, default=None)) is not None:
            run.log_params(
                reg_param=candidates[best_index].reg_param,
                elastic_net=candidates[best_index].elastic_net,
            )
            run.log_values({"cross_validated_roc_auc": [mean_aucs[best_index]]})

    fold_sizes = {fold: n_rows for fold, n_rows, _ in fold_totals}
    results = [
        (
            settings.reg_param,
            settings.elastic_net,
            fold,
            fold_sizes.get(fold, 0),
            aucs.get((index, fold)),
            index == best_index,
        )
        for index, settings in enumerate(candidates)
        for fold in range(n_folds)
    ]
    return create_local_dataframe(transactions.sparkSession, results, _RESULT_SCHEMA)


def _score_fold(
    dataset: DataFrame,
    counts: DataFrame,
    fold: int,
    factor: int,
    candidates: Sequence[FitSettings],
) -> DataFrame:
    """Return the validation fold's rows with each candidate's margin, using the candidate's index as ``model_id``."""
    is_validation = col("fold") == fold
    risk_lookup = build_risk_lookup(merge_counts(counts.where(~is_validation)))
    balanced = sampling.with_sample_weights(
        with_lookup_features(dataset.where(~is_validation), risk_lookup), factor
    )
    training_set = TrainingSet(store(balanced.select(TRAINING_COLUMNS)))
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        models = [
            as_linear_model(pipeline)
            for pipeline in pool.map(training_set.fit, candidates)
        ]
    return score_with_models(
        with_lookup_features(dataset.where(is_validation), risk_lookup),
        models_to_dataframe(dataset.sparkSession, models),
    )


def _compute_fold_aucs(
    scored_folds: Sequence[DataFrame],
) -> dict[tuple[int, int], float]:
    """Compute ROC AUC by candidate and fold in one ordered scan, omitting undefined values."""
    if not scored_folds:
        return {}
    keys = ["model_id", "fold"]
    auc_df = classification.compute_roc_auc(
        classification.count_by_margin(
            reduce(DataFrame.unionByName, scored_folds), keys
        ),
        keys,
    )
    return {
        (row.model_id, row.fold): row.auc
        for row in auc_df.where("auc IS NOT NULL").collect()
    }
