"""The fraud classifier: feature assembly, min-max scaling and logistic regression as one Spark ML pipeline."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from sparkrisk.frames import materialize_summary
from sparkrisk.operators.risk import FEATURES, FEATURE_SHORT_NAMES
from sparkrisk.operators.sampling import MissingClassError
from sparkrisk.operators.scaling import (
    SCALED_COLUMNS,
    compute_feature_ranges,
    min_max_scale,
)
from sparkrisk.operators.scoring import LinearModel

TRAINING_COLUMNS = [*FEATURES, "tx_fraud", "copies"]


@dataclass(frozen=True)
class FitSettings:
    """Elastic-net regularization and stopping criteria. The defaults match the quick, single-iteration training run."""

    max_iterations: int = 1
    reg_param: float = 0.2
    elastic_net: float = 0.8
    tolerance: float = 1e-6


class TrainingSet:
    """Training data with ``TRAINING_COLUMNS``, weighted by ``copies``. Statistics are computed once for all fits.

    Only rows matching the SQL predicate ``is_fitted`` are used for training, but feature ranges use all rows.
    Rows with missing features are dropped. The input is read several times, so materialize it if it is expensive.
    """

    def __init__(self, rows: DataFrame, is_fitted: str = "true"):
        rows = rows.dropna(subset=FEATURES)
        train_filter = f"FILTER (WHERE {is_fitted})"
        agg_exprs = (
            f"min(tx_fraud) {train_filter} < max(tx_fraud) {train_filter} AS has_both",
            f"sum(copies) {train_filter} AS total",
            f"sum(double(copies) * copies) {train_filter} AS squares",
        )
        summary_df = materialize_summary(compute_feature_ranges(rows, *agg_exprs))
        self._weights = summary_df.first()
        if not self._weights.has_both:
            raise MissingClassError(
                "Cannot fit the classifier: it needs both good and fraud rows with all features"
            )
        self._scaling = _build_scaling_stages(summary_df)
        # Scaling scalar columns produces the same vectors as the assembler and scaler stages, in half the time.
        scaled_df = min_max_scale(rows.where(is_fitted), summary_df)
        self._vectors = scaled_df.withColumn(
            "scaled_features", array_to_vector(array(*SCALED_COLUMNS))
        )

    def fit(self, settings: FitSettings) -> PipelineModel:
        """Fit the logistic regression with the given settings and return the full pipeline model."""
        lr = LogisticRegression(
            featuresCol="scaled_features",
            labelCol="tx_fraud",
            weightCol="copies",
            family="binomial",
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            **_adjust_penalty_for_weights(
                settings, self._weights.total, self._weights.squares
            ),
        )
        return PipelineModel([*self._scaling, lr.fit(self._vectors)])


def _build_scaling_stages(ranges_df: DataFrame) -> list[Transformer]:
    """Build the assembler and fit the scaler on two rows: the feature minimums and the feature maximums."""
    bound_cols = ", ".join(
        f"{bound}_{short_name}"
        for bound in ("min", "max")
        for short_name in FEATURE_SHORT_NAMES.values()
    )
    assembler = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="skip"
    )
    assembled_df = assembler.transform(
        ranges_df.selectExpr(f"stack(2, {bound_cols}) AS ({', '.join(FEATURES)})")
    )
    return [
        assembler,
        MinMaxScaler(inputCol="features", outputCol="scaled_features").fit(
            assembled_df
        ),
    ]


def _adjust_penalty_for_weights(
    settings: FitSettings, weight_sum: float, squared_weight_sum: float
) -> dict[str, float]:
    """Adjust the regularization so that weighted rows have the same optimum as duplicated rows.

    Coefficients are penalized in units of their feature's standard deviation. Spark's weighted variance divides by
    ``weight_sum - squared_weight_sum / weight_sum``, whereas duplicated rows would give ``weight_sum - 1``.
    """
    variance_ratio = (weight_sum - squared_weight_sum / weight_sum) / (weight_sum - 1)
    lasso = settings.reg_param * settings.elastic_net * math.sqrt(variance_ratio)
    ridge = settings.reg_param * (1 - settings.elastic_net) * variance_ratio
    return {
        "regParam": lasso + ridge,
        "elasticNetParam": lasso / (lasso + ridge) if lasso else 0.0,
    }


def with_probability(
    rows: DataFrame, pipeline: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted fraud probability. Rows with missing features are dropped."""
    return pipeline.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias(output_col)
    )


def scaled_coefficients(pipeline: PipelineModel) -> dict[str, float]:
    """Return the intercept and the coefficient of each min-max scaled feature."""
    lr_model = pipeline.stages[-1]
    return {
        "intercept": lr_model.intercept,
        **dict(zip(FEATURE_SHORT_NAMES.values(), lr_model.coefficients.toArray())),
    }


def as_linear_model(pipeline: PipelineModel) -> LinearModel:
    """Fold the scaling into the weights, so that scoring needs neither vectors nor the pipeline."""
    _, scaler, lr_model = pipeline.stages
    intercept, weights = lr_model.intercept, []
    ranges = zip(scaler.originalMin.toArray(), scaler.originalMax.toArray())
    for coefficient, (low, high) in zip(lr_model.coefficients.toArray(), ranges):
        weight = coefficient / (high - low) if high > low else 0.0
        intercept += -weight * low if high > low else 0.5 * coefficient
        weights.append(float(weight))
    return LinearModel(float(intercept), tuple(weights))
