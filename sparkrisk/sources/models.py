"""Fraud model registry: a table of linear weights, the active model selection, and fitted Spark ML pipelines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from sparkrisk.files import FileSystem, count_sequential_files
from sparkrisk.frames import (
    create_local_dataframe,
    collect_aggregates,
    to_parquet_bytes,
)
from sparkrisk.operators.scoring import WEIGHT_COLUMNS, LinearModel
from sparkrisk.schemas import SCHEMAS
from sparkrisk.sources.tables import read_table, table_path


@dataclass(frozen=True)
class ModelStore:
    """A directory containing the ``saved_models`` table and named pipelines. Models are never deleted.

    The active model is the most recently selected one, or the one with the highest ID if none has been selected.
    """

    spark: SparkSession
    folder: str

    def table(self) -> DataFrame:
        """Return all published models."""
        if self._files.exists(table_path(self.folder, "saved_models")):
            return read_table(self.spark, self.folder, "saved_models")
        return create_local_dataframe(self.spark, [], SCHEMAS["saved_models"])

    def in_service(self, model_id: int | None = None) -> LinearModel:
        """Return the model with the given ID (default: the active model). Raise ``LookupError`` if not found."""
        return self.find(model_id)[1]

    def id_in_service(self, model_id: int | None = None) -> int:
        return self.find(model_id)[0]

    def find(self, model_id: int | None = None) -> tuple[int, LinearModel]:
        """Return ``(model_id, model)`` for the given ID (default: the active model). See ``in_service``."""
        if model_id is None and (n_selections := self._count_choices()):
            model_id = self._files.read_json(self._choice_path(n_selections - 1))[
                "model_id"
            ]
        candidates_df = (
            self.table()
            if model_id is None
            else self.table().where(col("model_id") == model_id)
        )
        row = candidates_df.orderBy(desc("model_id")).first()
        if row is None:
            description = "model" if model_id is None else f"model {model_id}"
            raise LookupError(f"No {description} has been published in {self.folder}")
        return row.model_id, LinearModel(
            row.intercept, tuple(row[name] for name in WEIGHT_COLUMNS)
        )

    def choose(self, model_id: int) -> None:
        """Activate a published model, e.g. for a rollback. An unknown ID raises without changing the active model."""
        selection = {
            "model_id": self.id_in_service(model_id),
            "chosen_at": datetime.now(timezone.utc).isoformat(),
        }
        self._files.write_json(self._choice_path(self._count_choices()), selection)

    def next_id(self) -> int:
        """Return the next ID that ``publish`` will assign."""
        return collect_aggregates(
            self.table(), next_id="coalesce(max(model_id), 0) + 1"
        )["next_id"]

    def publish(self, model: LinearModel, model_id: int | None = None) -> int:
        """Save and activate a new model, using the next ID by default, and return its ID."""
        model_id = self.next_id() if model_id is None else model_id
        row = (model_id, datetime.now(timezone.utc), model.intercept, *model.weights)
        parquet_bytes = to_parquet_bytes(
            [row], StructType.fromDDL(SCHEMAS["saved_models"])
        )
        self._files.write_bytes(
            f"{table_path(self.folder, 'saved_models')}/part-{model_id}.parquet",
            parquet_bytes,
        )
        if self._count_choices():
            self.choose(model_id)
        return model_id

    def save_pipeline(self, name: str, pipeline: PipelineModel) -> None:
        """Save a fitted pipeline with all its stages, overwriting any existing pipeline with the same name."""
        pipeline.write().overwrite().save(f"{self.folder}/pipelines/{name}")

    def load_pipeline(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/pipelines/{name}")

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    def _count_choices(self) -> int:
        return count_sequential_files(
            lambda index: self._files.exists(self._choice_path(index))
        )

    def _choice_path(self, index: int) -> str:
        return f"{self.folder}/choices/{index}.json"
