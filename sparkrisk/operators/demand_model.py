"""Random forest model for forecasting hourly rentals."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from sparkrisk.functions.numeric import is_finite
from sparkrisk.scratch import checkpoint

TARGET = "cnt"
NUMERIC_FEATURES = ("temp", "atemp", "hum", "windspeed", "mnth", "hr", "weekday")
CATEGORICAL_FEATURES = ("season", "holiday", "workingday")

_FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]

# Default training parallelism, adjusted up or down to keep the rows per task within these bounds.
_DEFAULT_NUM_TASKS = 64
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each level of tree depth costs one pass over the training data."""

    trees: int = 50
    max_depth: int = 6
    seed: int = 0


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings whose features and target are all finite."""
    return readings.where(
        " AND ".join(is_finite(name) for name in [*_FEATURES, TARGET])
    )


def fit_forest(
    readings: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit the random forest on complete readings.

    Bagging depends on partitioning and row order. Both are determined by ``reading_id`` here, so training is
    reproducible regardless of storage layout, cluster or task retries.
    """
    n_rows = readings.count()
    if n_rows == 0:
        raise ValueError(
            "Cannot fit the demand forest: there are no complete readings to train on"
        )
    n_tasks = math.ceil(
        min(
            max(_DEFAULT_NUM_TASKS, n_rows / _MAX_ROWS_PER_TASK),
            n_rows / _MIN_ROWS_PER_TASK,
        )
    )
    train_df = (
        readings.repartition(n_tasks, "reading_id")
        .sortWithinPartitions("reading_id")
        .select(*_FEATURES, TARGET)
    )
    forest = RandomForestRegressor(
        labelCol=TARGET,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="all",
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), forest]
    ).fit(checkpoint(train_df))


def predict(readings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``prediction`` column to complete readings."""
    return model.transform(readings).drop("features")
