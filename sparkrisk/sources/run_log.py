"""Experiment tracking: a table of runs with their parameters, and a table of metric histories."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    lit,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from sparkrisk.frames import get_time_bounds
from sparkrisk.operators.experiments import param
from sparkrisk.operators.joins import Lookup
from sparkrisk.operators.rows import deduplicate_by_max
from sparkrisk.schemas import SCHEMAS
from sparkrisk.sources.batch_log import BatchLog, random_id, deterministic_id

METRIC_COLUMNS = ["run_id", "metric_key", "metric_value", "metric_step", "logged_at"]

# Streaming metrics are buffered and flushed at this interval to avoid creating one directory per micro-batch.
_FLUSH_INTERVAL_SECONDS = 300


class RunLog:
    """Append-only run and metric tables. Each write is committed atomically to its own directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._runs = BatchLog(spark, f"{folder}/runs")
        self._metrics = BatchLog(spark, f"{folder}/metrics")

    def runs(self) -> DataFrame:
        """Return each run's latest state, ranked by end time and then parameter count, which never decreases."""
        states_df = self._runs.read(empty_schema=SCHEMAS["model_runs"]).withColumn(
            "n_params", size("params")
        )
        return deduplicate_by_max(
            states_df.drop("batch"), ["run_id"], ["ended_at", "n_params"]
        ).drop("n_params")

    def run_that_made(self, model_id: int) -> int | None:
        """Return the ID of the latest non-failed run that published ``model_id``, or None if there is none."""
        matches_model = param("published_model_id") == str(model_id)
        latest_run = (
            self.runs()
            .where(matches_model)
            .where("run_status != 'FAILED'")
            .orderBy(desc("started_at"))
            .first()
        )
        return latest_run and latest_run.run_id

    @contextmanager
    def run(self, experiment: str, params: Mapping[str, object]) -> Iterator[Run]:
        """Track the block as a run: RUNNING on entry, then FINISHED on success or FAILED with an ``error`` parameter.

        Exceptions are re-raised.
        """
        run = Run(self, experiment, params)
        try:
            yield run
        except BaseException as error:
            run.close("FAILED", error=f"{type(error).__name__}: {error}")
            raise
        run.close("FINISHED")

    def metrics(self) -> DataFrame:
        return self._metrics.read(empty_schema=SCHEMAS["run_metrics"]).drop("batch")

    def metrics_by_experiment(self) -> DataFrame:
        """Return the metrics joined with their run's ``experiment_id``."""
        return (
            self._run_lookup()
            .join_to(self.metrics(), "inner")
            .select("experiment_id", *METRIC_COLUMNS)
        )

    def append_runs(self, runs: DataFrame) -> None:
        """Deduplicate runs by ``run_id`` and append those not already in the log."""
        self._runs.write(
            runs.dropDuplicates(["run_id"]).join(self.runs(), "run_id", "left_anti"),
            random_id(),
        )

    def append_metrics(self, metrics: DataFrame) -> None:
        """Append metric rows not already in the log, dropping those with an unknown ``run_id``.

        Rows are deduplicated on all columns, which preserves each metric's history and makes retries idempotent.
        """
        # Duplicates can only occur within the same time range, so Parquet statistics can skip the rest of the log.
        existing_df = self.metrics().where(
            col("logged_at").between(*get_time_bounds(metrics, "logged_at"))
        )
        valid_df = self._run_lookup().join_to(
            metrics.select(METRIC_COLUMNS), "left_semi"
        )
        self._metrics.write(
            valid_df.distinct().join(existing_df, METRIC_COLUMNS, "left_anti"),
            random_id(),
        )

    def log_state(self, state: Sequence) -> None:
        """Append a row to the run table, superseding the run's earlier states."""
        self._runs.write_records([state], SCHEMAS["model_runs"], random_id())

    def log_values(
        self, run_id: int, histories: Mapping[str, Sequence[float | None]]
    ) -> None:
        """Log short metric histories for one run, numbering steps from 0 and skipping None values."""
        now = datetime.now(timezone.utc)
        records = [
            (run_id, key, value, step, now)
            for key, values in histories.items()
            for step, value in enumerate(values)
            if value is not None
        ]
        self.log_records(records, deterministic_id(run_id, histories))

    def log_records(self, records: Sequence[Sequence], batch_id: int) -> None:
        """Write a small batch of Python metric records idempotently, like ``log_once``."""
        self._metrics.write_records(records, SCHEMAS["run_metrics"], batch_id)

    def log_results(
        self,
        results: DataFrame,
        experiment: str,
        key_column: str,
        params: Mapping[str, str],
        metric_names: Sequence[str],
    ) -> None:
        """Log one finished run per row of ``results``, identified by ``key_column``.

        ``params`` maps parameter names to columns. Each column in ``metric_names`` is logged as a metric of that name.
        """
        batch_id = random_id()
        keyed_df = results.withColumn(
            "run_id", shiftrightunsigned(xxhash64(lit(batch_id), key_column), 1)
        )
        param_entries = [
            struct(
                lit(name).alias("param_key"),
                col(column).cast("string").alias("param_value"),
            )
            for name, column in params.items()
        ]
        runs = keyed_df.select(
            "run_id",
            lit(deterministic_id(experiment)).alias("experiment_id"),
            concat_ws(" ", lit(experiment), key_column).alias("run_name"),
            lit("FINISHED").alias("run_status"),
            F.now().alias("started_at"),
            F.now().alias("ended_at"),
            array(*param_entries).alias("params"),
        )
        self._runs.write(runs, batch_id)
        metrics = keyed_df.unpivot(
            "run_id", list(metric_names), "metric_key", "metric_value"
        ).where("metric_value IS NOT NULL")
        self.log_once(
            metrics.selectExpr("*", "0L AS metric_step", "now() AS logged_at"), batch_id
        )

    def log_once(self, metrics: DataFrame, batch_id: int) -> None:
        """Write metrics unless ``batch_id`` is already committed. Unlike ``append_metrics``, this doesn't scan the log."""
        self._metrics.write(metrics.select(METRIC_COLUMNS), batch_id)

    def _run_lookup(self) -> Lookup:
        lookup_df = self.runs().select("run_id", "experiment_id")
        return Lookup.of_at_most(lookup_df.count(), lookup_df, ["run_id"])


class Run:
    """An active experiment run; see ``RunLog.run``."""

    def __init__(self, log: RunLog, experiment: str, params: Mapping[str, object]):
        self.log, self.run_id = log, random_id()
        self._experiment = experiment
        self._started_at = datetime.now(timezone.utc)
        self._params = {}
        self._steps = []
        self._written_at = time.monotonic()
        self.log_params(**params)

    def log_params(self, **params: object) -> None:
        """Log additional parameters immediately, skipping None values."""
        self._log_state("RUNNING", None, params)

    def add_input(self, n_rows: int) -> None:
        """Increment the ``n_input`` parameter by ``n_rows``. It is persisted with the run's next state update."""
        self._params["n_input"] = self._params.get("n_input", 0) + n_rows

    def log_values(self, histories: Mapping[str, Sequence[float | None]]) -> None:
        self.log.log_values(self.run_id, histories)

    def log_step(self, key: str, step: int, value: float) -> None:
        """Buffer one metric value, flushing if the flush interval has elapsed. Closing the run flushes the rest."""
        self._steps.append((self.run_id, key, value, step, datetime.now(timezone.utc)))
        if time.monotonic() - self._written_at >= _FLUSH_INTERVAL_SECONDS:
            self._write_steps()

    def close(self, status: str, **params: object) -> None:
        self._write_steps()
        self._log_state(status, datetime.now(timezone.utc), params)

    def _write_steps(self) -> None:
        if self._steps:
            self.log.log_records(self._steps, random_id())
        self._steps, self._written_at = [], time.monotonic()

    def _log_state(
        self, status: str, ended_at: datetime | None, params: Mapping[str, object]
    ) -> None:
        self._params |= {
            key: value for key, value in params.items() if value is not None
        }
        param_entries = [
            {"param_key": key, "param_value": str(value)}
            for key, value in self._params.items()
        ]
        identifiers = self.run_id, deterministic_id(self._experiment), self._experiment
        self.log.log_state(
            (*identifiers, status, self._started_at, ended_at, param_entries)
        )
