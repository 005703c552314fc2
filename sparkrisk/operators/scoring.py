"""Linear model scoring using native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.frames import create_local_dataframe
from sparkrisk.functions.numeric import double, logistic
from sparkrisk.operators.joins import cross_join_variants
from sparkrisk.operators.risk import FEATURES, FEATURE_SHORT_NAMES

WEIGHT_COLUMNS = [f"w_{name}" for name in FEATURE_SHORT_NAMES.values()]


@dataclass(frozen=True)
class LinearModel:
    """Linear model of the log-odds of fraud, with one weight for each of the unscaled ``FEATURES``."""

    intercept: float
    weights: tuple[float, ...]

    def margin(self) -> str:
        """Return a SQL expression for the log-odds, which is null if any feature is null."""
        terms = (
            f"{double(weight)} * {name}"
            for weight, name in zip(self.weights, FEATURES, strict=True)
        )
        return " + ".join([double(self.intercept), *terms])


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``margin``, ``probability`` and a 0 or 1 ``prediction``. All are null if any feature is null."""
    return df.selectExpr("*", f"{model.margin()} AS margin").selectExpr(
        "*", f"{logistic('margin')} AS probability", "int(margin > 0) AS prediction"
    )


def score_with_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Score in a single pass, returning one row per input row and model with ``model_id`` and ``margin`` added."""
    weights = models.select("model_id", "intercept", *WEIGHT_COLUMNS)
    margin = " + ".join(
        [
            "intercept",
            *(f"{weight} * {name}" for weight, name in zip(WEIGHT_COLUMNS, FEATURES)),
        ]
    )
    return cross_join_variants(df, weights, weights.count()).selectExpr(
        *df.columns, "model_id", f"{margin} AS margin"
    )


def models_to_dataframe(
    spark: SparkSession, models: Sequence[LinearModel]
) -> DataFrame:
    """Convert models to a DataFrame for ``score_with_models``, using each model's index as its ``model_id``."""
    schema = ", ".join(
        [
            "model_id bigint",
            *(f"{name} double" for name in ("intercept", *WEIGHT_COLUMNS)),
        ]
    )
    rows = [
        (model_id, model.intercept, *model.weights)
        for model_id, model in enumerate(models)
    ]
    return create_local_dataframe(spark, rows, schema)
