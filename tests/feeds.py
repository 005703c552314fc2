"""Helpers for feeding streams in batches, with a clean stop or simulated crash after each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkrisk.schemas import SCHEMAS
from sparkrisk.streaming.runner import run_available
from tests.odd_tables import write_parquet

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def split_rows(rows: Sequence[tuple], *split_points: int) -> list[Sequence[tuple]]:
    """Split the rows into batches at the given indices."""
    return [rows[start:end] for start, end in pairwise([0, *split_points, len(rows)])]


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint_dir / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


class FileStreamFeed:
    """A streaming file source for the named table, with a checkpoint for the job that reads it."""

    def __init__(self, spark: SparkSession, base_dir: Path, table: str):
        self._table = table
        self._arrivals = base_dir / "arrivals"
        self._progress = base_dir / "progress"
        self._arrivals.mkdir(parents=True)
        self._stream = spark.readStream.schema(SCHEMAS[table]).parquet(
            str(self._arrivals)
        )

    def run(self, job: StreamingJob, rows: Sequence[tuple] | None = None) -> None:
        """Write any given rows to the source, then restart the job and process all available data."""
        if rows is not None:
            write_parquet(
                self._arrivals / f"{len(list(self._arrivals.iterdir()))}.parquet",
                self._table,
                rows,
            )
        run_available(job(self._stream), str(self._progress))

    def run_roughly(
        self,
        job: StreamingJob,
        first_batch: Sequence[tuple],
        second_batch: Sequence[tuple],
        third_batch: Sequence[tuple],
    ) -> None:
        """Stop cleanly after the first batch, simulate a crash during the second, then recover and process the third."""
        self.run(job, first_batch)
        self.run(job, second_batch)
        remove_last_commit(self._progress)
        self.run(job, third_batch)
