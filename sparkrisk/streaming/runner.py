"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkrisk.files import FileSystem
from sparkrisk.operators.loads import compute_load_boundaries, with_load_index
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.session import limit_shuffle_partitions, total_cores

_MIN_REPLAY_BATCHES = 2
_MAX_ROWS_PER_CORE = 500_000
_MIN_ROWS_PER_FILE = 5_000


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_location``. Without a trigger ``interval``, batches run back to back."""
    writer = writer.option("checkpointLocation", checkpoint_location)
    return (writer.trigger(processingTime=interval) if interval else writer).start()


def run_available(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all new data since the last run, in as many batches as the source's rate limits require, then stop."""
    start(writer.trigger(availableNow=True), checkpoint_location).awaitTermination()


class TableReplay:
    """Replays an archived table as a stream in its original order, for backfills and testing on historical data.

    The rows are split, unchanged, into batches of bounded size, ordered by the integer SQL expression
    ``position``. Each batch is one ``delivery`` partition, moved as a unit into the source directory of ``stream``.
    """

    def __init__(self, rows: DataFrame, position: str, n_deliveries: int | None = None):
        spark = rows.sparkSession
        self.folder = create_scratch_folder(spark, "replay")
        self.progress = f"{self.folder}/progress"
        self._files = FileSystem(spark, self.folder)

        n_rows = rows.count()
        self._useful_partitions = max(
            total_cores(spark), math.ceil(n_rows / _MAX_ROWS_PER_CORE)
        )
        n_deliveries = n_deliveries or max(
            _MIN_REPLAY_BATCHES,
            math.ceil(n_rows / total_cores(spark) / _MAX_ROWS_PER_CORE),
        )
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, math.ceil(n_rows / n_deliveries / total_cores(spark))
        )
        indexed_rows = with_load_index(
            rows,
            position,
            compute_load_boundaries(rows, position, n_deliveries),
            "delivery",
        )
        indexed_rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "delivery"
        ).parquet(self._at("waiting"))
        if n_rows == 0:
            # Jobs create their outputs on the first batch, so even an empty table needs one delivery partition.
            rows.write.parquet(self._at("waiting/delivery=0"))

        partition_dirs = (
            name
            for name in self._files.names_in(self._at("waiting"))
            if name.startswith("delivery=")
        )
        self._waiting = sorted(
            partition_dirs, key=lambda name: int(name.partition("=")[2])
        )
        self._files.make_folder(self._at("delivered"))
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._at("delivered"))

    def deliver(self) -> bool:
        """Move the next pending partition into the source directory. Return False if none remain."""
        if not self._waiting:
            return False
        partition_dir = self._waiting.pop(0)
        self._files.rename(
            self._at(f"waiting/{partition_dir}"), self._at(f"delivered/{partition_dir}")
        )
        return True

    def run(self, writer: DataStreamWriter) -> None:
        """Run a job on ``stream`` over all pending partitions, one micro-batch each."""
        self.deliver()
        with limit_shuffle_partitions(
            self.stream.sparkSession, self._useful_partitions
        ):
            query = start(writer, self.progress)
        try:
            query.processAllAvailable()
            while self.deliver():
                query.processAllAvailable()
                # The call above may return early, based on a file listing that started just before the move.
                query.processAllAvailable()
        finally:
            query.stop()

    def _at(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"
