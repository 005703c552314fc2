"""Batch scoring and evaluation of saved models on the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, to_date

from sparkrisk.frames import create_local_dataframe
from sparkrisk.jobs.scoring import (
    REVERSAL_SCHEMA,
    find_reversed_decisions,
    roll_back,
    score_history,
)
from sparkrisk.operators import classification
from sparkrisk.operators.classification import OUTCOMES, Bootstrap
from sparkrisk.operators.experiments import score_summary, t_test
from sparkrisk.operators.risk import with_in_sample_features
from sparkrisk.operators.sampling import filter_labelled
from sparkrisk.operators.scoring import score, score_with_models
from sparkrisk.plans.inputs import read_valid_transactions
from sparkrisk.scratch import checkpoint, create_scratch_folder, store
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.tables import read_table, table_path


def score_transactions(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Return the active model's fraud probability and prediction for each scorable transaction."""
    model = ModelStore(spark, data_dir).in_service(model_id)
    return score_history(read_table(spark, data_dir, "card_transactions"), model)


def roll_back_model(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Roll back a copy of the model store (to the previous model by default) and return the reversed decisions."""
    model_store = ModelStore(spark, create_scratch_folder(spark, "models"))
    models_df = store(
        ModelStore(spark, data_dir).table(),
        table_path(model_store.folder, "saved_models"),
    )
    if model_id is None:
        latest_models = models_df.orderBy(desc("model_id")).take(2)
        if len(latest_models) < 2:
            return create_local_dataframe(spark, [], REVERSAL_SCHEMA)
        model_id = latest_models[1].model_id
    replaced_model_id = roll_back(model_store, model_id)
    transactions_df = read_table(spark, data_dir, "card_transactions")
    return find_reversed_decisions(
        transactions_df, model_store, replaced_model_id, model_store.id_in_service()
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracy, precision, recall, F1 and false positive rate."""
    model_ids_df, scored_df = _score_with_all_models(spark, data_dir)
    metrics_df = classification.compute_confusion_metrics(scored_df, ["model_id"])
    return model_ids_df.join(metrics_df, "model_id", "left").fillna(0, OUTCOMES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model."""
    model_ids_df, scored_df = _score_with_all_models(spark, data_dir)
    auc_df = classification.compute_roc_auc(
        classification.count_by_margin(scored_df, ["model_id"]), ["model_id"]
    )
    return model_ids_df.join(auc_df, "model_id", "left").fillna(
        0, ["n_fraud", "n_good"]
    )


def roc_curve_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's ROC curve, downsampled for plotting."""
    return classification.approximate_roc_curve(
        filter_labelled(_score_with_active_model(spark, data_dir))
    )


def threshold_within_reject_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 within the false positive rate limit for each saved model."""
    _, scored_df = _score_with_all_models(spark, data_dir)
    return classification.find_best_threshold(
        scored_df.select("model_id", "margin", "tx_fraud"), ["model_id"]
    )


def daily_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's daily metrics and flag days that exceed the false positive rate limit."""
    scored_df = filter_labelled(_score_with_active_model(spark, data_dir)).withColumn(
        "tx_date", to_date("tx_datetime")
    )
    return classification.compute_confusion_metrics(scored_df, ["tx_date"]).selectExpr(
        "tx_date",
        *OUTCOMES,
        "f1",
        "false_reject_rate",
        f"{classification.exceeds_fpr_limit()} AS over_limit",
    )


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's recall per fraud scenario, exposing gaps that overall recall hides."""
    _, scored_df = _score_with_all_models(spark, data_dir)
    group_keys = ["model_id", "tx_fraud_scenario"]
    metrics_df = classification.compute_confusion_metrics(
        scored_df.where("tx_fraud = 1"), group_keys
    )
    return metrics_df.selectExpr(
        *group_keys, "tp + fn AS n_fraud", "tp AS n_caught", "fraud_recall"
    )


def bootstrap_auc(
    spark: SparkSession, data_dir: str, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Compute the active model's ROC AUC per bootstrap replicate, with the mean and full-sample AUC."""
    counts_df = classification.count_by_margin(
        filter_labelled(_score_with_active_model(spark, data_dir)), []
    )
    resamples_df = classification.resample(counts_df, [], bootstrap, original=True)
    summary_df = classification.compute_roc_auc(resamples_df, ["replicate"]).selectExpr(
        "map_from_entries(collect_list(struct(replicate, struct(n_fraud, n_good, auc)))) AS found",
        "avg(if(replicate > 0, auc, NULL)) AS auc_mean",
        "max(if(replicate = 0, auc, NULL)) AS full_auc",
    )
    return summary_df.selectExpr(
        "*", f"explode(sequence(1, {bootstrap.replicates})) AS replicate"
    ).selectExpr(
        "replicate",
        "coalesce(found[replicate].n_fraud, 0) AS n_fraud",
        "coalesce(found[replicate].n_good, 0) AS n_good",
        "found[replicate].auc AS auc",
        "auc_mean",
        "full_auc",
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """A/B-test the latest saved model against each older one, using independent bootstrap samples."""
    model_ids_df, scored_df = _score_with_all_models(spark, data_dir)
    resamples_df = classification.resample(
        classification.count_by_margin(scored_df, ["model_id"]), ["model_id"], bootstrap
    )
    model_aucs_df = checkpoint(
        classification.compute_roc_auc(resamples_df, ["model_id", "replicate"])
        .groupBy("model_id")
        .agg(
            expr("map_from_entries(collect_list(struct(replicate, auc))) AS found"),
            expr(f"{score_summary('auc')} AS scores"),
        )
    )
    aucs_expr = f"transform(sequence(1, {bootstrap.replicates}), replicate -> found[replicate]) AS aucs"
    results_df = model_ids_df.join(model_aucs_df, "model_id", "left").selectExpr(
        "model_id", aucs_expr, "scores"
    )
    is_latest = col("model_id") == model_ids_df.agg(F.max("model_id")).first()[0]
    pairs_df = results_df.where(~is_latest).withColumn(
        "newest", results_df.where(is_latest).select(struct("*")).scalar()
    )
    return t_test(pairs_df, "newest.scores", "scores").selectExpr(
        "model_id",
        "newest.model_id AS challenger_id",
        "aucs",
        "newest.aucs AS challenger_aucs",
        "p_value",
        "is_better AS challenger_wins",
    )


def _score_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        with_in_sample_features(read_valid_transactions(spark, data_dir)),
        ModelStore(spark, data_dir).in_service(),
    )


def _score_with_all_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all model IDs and the scored transactions. The IDs let callers retain models with no scored rows."""
    models_df = ModelStore(spark, data_dir).table()
    labelled_df = filter_labelled(
        with_in_sample_features(read_valid_transactions(spark, data_dir))
    )
    return models_df.select("model_id"), score_with_models(labelled_df, models_df)
