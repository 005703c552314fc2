"""Parquet output in numbered batches with exactly-once commits."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from sparkrisk.files import FileSystem, count_sequential_files
from sparkrisk.frames import (
    create_local_dataframe,
    collect_aggregates,
    to_parquet_bytes,
)

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")


def deterministic_id(*parts: object) -> int:
    """Hash the given parts into a deterministic, non-negative 63-bit ID."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8], "big") >> 1


def random_id() -> int:
    """Generate a random ID so that concurrent writers don't need to coordinate batch IDs."""
    return deterministic_id(uuid.uuid4())


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's streaming query ID, which is stable as long as its checkpoint is kept."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class BatchLog:
    """An append-only log stored as ``batch=<batch_id>`` partition directories.

    A batch is committed once its metadata file, which is written last, exists in ``_commits``. An uncommitted write
    is invisible to readers and is overwritten on retry; a committed batch is never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        metadata: Mapping[str, Any] | None = None,
        **aggregates: str,
    ) -> dict[str, Any]:
        """Write a batch idempotently. Raise ``FileExistsError`` if a different query committed the same batch ID.

        Returns the commit metadata, including the ``metadata`` entries and the values of the SQL ``aggregates``.
        """
        query_id = current_stream_id(self.spark)
        if self.has(batch_id):
            commit = self.note(batch_id)
            if commit["stream"] != query_id:
                raise FileExistsError(
                    f"{self._path(batch_id)} was written by another job or under other saved progress"
                )
            # A replayed micro-batch must still be evaluated, or the query's state store isn't updated.
            rows.write.format("noop").mode("append").save()
            return commit
        rows.write.mode("overwrite").parquet(self._path(batch_id))
        commit = {
            **(metadata or {}),
            "stream": query_id,
            "schema": rows.schema.jsonValue(),
        }
        if aggregates:
            commit.update(
                collect_aggregates(
                    self.spark.read.schema(rows.schema).parquet(self._path(batch_id)),
                    **aggregates,
                )
            )
        self._files.write_json(self._note_path(batch_id), commit)
        return commit

    def write_records(
        self, records: Sequence[Sequence], schema: str, batch_id: int
    ) -> None:
        """Idempotently write a small batch of Python records from the driver, without running a Spark job."""
        if not self.has(batch_id):
            struct_type = StructType.fromDDL(schema)
            path = f"{self._path(batch_id)}/part-0.parquet"
            if not self._files.exists(path):
                self._files.write_bytes(path, to_parquet_bytes(records, struct_type))
            self._files.write_json(
                self._note_path(batch_id),
                {"stream": None, "schema": struct_type.jsonValue()},
            )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that commits each micro-batch to this log."""
        return stream_df.writeStream.foreachBatch(self.write)

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._note_path(batch_id))

    def note(self, batch_id: int) -> dict[str, Any]:
        return self._files.read_json(self._note_path(batch_id))

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        matches = map(
            _COMMIT_FILE_PATTERN.fullmatch,
            self._files.names_in(f"{self.folder}/_commits"),
        )
        return sorted(int(match[1]) for match in matches if match)

    def latest(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none. Assumes consecutive IDs starting at 0."""
        return count_sequential_files(self.has) - 1

    def schema(self, batch_id: int) -> StructType:
        return StructType.fromJson(self.note(batch_id)["schema"])

    def size(self, batch_id: int) -> int:
        """Return the stored size of a batch in bytes."""
        return self._files.size(self._path(batch_id))

    def read(
        self, batch_ids: Sequence[int] | None = None, empty_schema: str | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed), with the batch ID in the ``batch`` column."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        if not batch_ids:
            if empty_schema is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.folder} yet"
                )
            return create_local_dataframe(
                self.spark, [], f"{empty_schema}, batch bigint"
            )
        schema = self.schema(batch_ids[-1]).add("batch", LongType())
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, batch_ids))
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _note_path(self, batch_id: int) -> str:
        return f"{self.folder}/_commits/{batch_id}.json"
