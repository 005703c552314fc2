"""Prepare training data, then train, save and promote the fraud classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.frames import create_local_dataframe
from sparkrisk.jobs.training import (
    SPLIT_SEED,
    TEST_FRACTION,
    build_training_set,
    fit_and_score_holdout,
    fit_on_full_dataset,
    train_and_promote,
)
from sparkrisk.jobs.tuning import cross_validate, build_param_grid
from sparkrisk.operators import sampling
from sparkrisk.operators.cleaning import downcast_for_training
from sparkrisk.operators.fraud_model import (
    FitSettings,
    scaled_coefficients,
    with_probability,
)
from sparkrisk.operators.risk import (
    FRAUD_PERCENT_COLUMN,
    cast_percent_to_float,
    with_in_sample_features,
)
from sparkrisk.operators.scaling import (
    SCALED_COLUMNS,
    compute_feature_ranges,
    min_max_scale,
)
from sparkrisk.operators.service import parse_valid_requests
from sparkrisk.plans.inputs import (
    read_archived_lines,
    read_request_log,
    read_valid_transactions,
)
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_table

QUICK_RUN_ROWS = 20_000

_CONVERGENCE_SETTINGS = FitSettings(max_iterations=500, tolerance=1e-12)


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast valid transactions to the training schema and add the hour of day."""
    return downcast_for_training(read_valid_transactions(spark, data_dir))


def cap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic subset of the transaction history for a quick training run."""
    return sampling.sort_and_limit(
        read_table(spark, data_dir, "card_transactions"), QUICK_RUN_ROWS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the oversampling factor needed to balance it."""
    return sampling.count_classes(read_valid_transactions(spark, data_dir))


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled transactions with fraud rows oversampled to roughly balance the classes."""
    transactions_df = read_valid_transactions(spark, data_dir)
    return sampling.oversample(
        transactions_df, sampling.compute_balancing_factor(transactions_df)
    ).drop("copy_no")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the four features to [0, 1], excluding transactions with missing features."""
    features_df = with_in_sample_features(read_valid_transactions(spark, data_dir))
    return min_max_scale(features_df, compute_feature_ranges(features_df)).select(
        "transaction_id", "tx_fraud", *SCALED_COLUMNS
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign an 80/20 train/test split, keeping rows with the same transaction ID in the same split."""
    return sampling.assign_split(
        read_table(spark, data_dir, "card_transactions"),
        ["transaction_id"],
        TEST_FRACTION,
        seed,
    )


def training_set_from_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a balanced, scaled training set from the raw day files."""
    return build_training_set(
        read_archived_lines(spark, data_dir),
        create_scratch_folder(spark, "training-set"),
    )


def fit_fraud_model_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularized classifier to convergence and return its coefficients, or no rows if a class is missing."""
    try:
        coefficients = scaled_coefficients(
            fit_on_full_dataset(
                read_table(spark, data_dir, "card_transactions"), _CONVERGENCE_SETTINGS
            )
        )
    except sampling.MissingClassError:
        coefficients = {}
    return create_local_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )


def train_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training split only, then score both the training and test splits."""
    scored_df = fit_and_score_holdout(
        read_table(spark, data_dir, "card_transactions"),
        FitSettings(max_iterations=100),
    )
    base_columns = [
        "transaction_id",
        "tx_datetime",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    ]
    return cast_percent_to_float(scored_df).select(
        *base_columns, "side", FRAUD_PERCENT_COLUMN, "probability", "prediction"
    )


def save_reload_and_serve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, then score valid requests with the original and reloaded models."""
    model = fit_on_full_dataset(read_table(spark, data_dir, "card_transactions"))
    model_store = ModelStore(spark, create_scratch_folder(spark, "models"))
    model_store.save_pipeline("candidate", model)
    requests_df = parse_valid_requests(read_request_log(spark, data_dir))
    requests_df = with_probability(requests_df, model, "probability_before")
    requests_df = with_probability(
        requests_df, model_store.load_pipeline("candidate"), "probability_after"
    )
    prediction_expr = "int(probability_after > 0.5) AS pred"
    return requests_df.selectExpr(
        "request_id", "probability_before", "probability_after", prediction_expr
    )


def train_and_promote_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the transaction history and promote the model if it significantly outperforms the best logged run."""
    transactions_df = read_table(spark, data_dir, "card_transactions")
    past_metrics_df = read_table(spark, data_dir, "run_metrics")
    model_store = ModelStore(spark, create_scratch_folder(spark, "models"))
    run_log = RunLog(spark, create_scratch_folder(spark, "log"))
    return train_and_promote(
        transactions_df, model_store, run_log, past_metrics_df
    ).drop("run_id")


def tune_fraud_model(
    spark: SparkSession,
    data_dir: str,
    reg_params: Sequence[float] = (0.01, 0.2),
    elastic_nets: Sequence[float] = (0.0, 0.8),
    log_folder: str | None = None,
) -> DataFrame:
    """Return cross-validated ROC AUC for each regularization and elastic-net pair, flagging and logging the best."""
    run_log = RunLog(spark, log_folder or create_scratch_folder(spark, "log"))
    return cross_validate(
        read_table(spark, data_dir, "card_transactions"),
        build_param_grid(reg_params, elastic_nets),
        run_log,
    )
