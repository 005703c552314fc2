"""Tests for the contents of persistent tables after retried, failed and late writes."""

import re
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.files import FileSystem, count_sequential_files
from sparkrisk.frames import create_local_dataframe
from sparkrisk.jobs.scoring import roll_back
from sparkrisk.jobs.transactions import add_load_to_risk_table, get_risk_table
from sparkrisk.operators.risk import cast_percent_to_float
from sparkrisk.operators.scoring import LinearModel
from sparkrisk.plans.transactions_sql import TERMINAL_RISK
from sparkrisk.schemas import SCHEMAS
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.daily_table import DailyTable
from sparkrisk.sources.hourly_files import read_hourly_files
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.models import ModelStore
from sparkrisk.sources.run_log import RunLog
from sparkrisk.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    get_file_mtimes,
    get_physical_plan,
    to_sorted_rows,
)
from tests.feeds import split_rows

SCHEMA = "key string, n bigint"


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame that raises an error in one task when written."""
    return spark.range(8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('lost on purpose'), id) AS n"
    )


def get_scanned_folders(rows: DataFrame) -> set[str]:
    return {
        re.search(r"snapshots/\d+|changes/batch=\d+", path)[0]
        for path in rows.inputFiles()
    }


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost on purpose"):
        log.write(make_failing_df(spark), 0)
    assert (log.numbers(), log.latest(), log.read(empty_schema=SCHEMA).count()) == (
        [],
        -1,
        0,
    )
    for n in (1, 2):
        log.write(create_local_dataframe(spark, [("a", n)], SCHEMA), 0)
    assert to_sorted_rows(log.read()) == [("a", 1, 0)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        create_local_dataframe(spark, [("1", 0)], SCHEMA), ["n"], progress="first"
    )
    with pytest.raises(Exception, match="lost on purpose"):
        table.upsert(make_failing_df(spark), ["n"], progress="second")
    assert (to_sorted_rows(table.read()), table.progress()) == ([("1", 0)], "first")


def test_versioned_reads_are_correct_across_snapshots(spark, tmp_path):
    loads = [
        [("a", 5), ("a", 1)],
        [("b", 2), ("a", 3)],
        [],
        [("a", 4)],
        [("b", 7), ("c", -1)],
    ]
    max_table, sum_table = (
        KeyedTable(spark, str(tmp_path / name), ["key"], snapshot_every=2)
        for name in "gs"
    )
    for load in loads:
        max_table.upsert(create_local_dataframe(spark, load, SCHEMA), ["n"])
        sum_table.accumulate(create_local_dataframe(spark, load, SCHEMA), add_up)

    values_by_key = defaultdict(list)
    for version, load in enumerate(loads):
        for key, n in load:
            values_by_key[key].append(n)
        assert dict(max_table.read(version).collect()) == {
            key: max(values) for key, values in values_by_key.items()
        }
        assert dict(sum_table.read(version).collect()) == {
            key: sum(values) for key, values in values_by_key.items()
        }
    assert get_scanned_folders(sum_table.read()) == {"snapshots/3", "changes/batch=4"}


def test_small_load_avoids_full_table_shuffle_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], 2, range_bytes=40_000)
    expected = dict.fromkeys(range(60_000), 1)
    table.accumulate(
        spark.range(len(expected)).selectExpr("id AS key", "1L AS n"), add_up
    )
    range_files = set(table.read().inputFiles())
    assert len(range_files) >= 5

    updates_df = create_local_dataframe(
        spark, [(-1, 5), (7, 5), (10**9, 5)], "key bigint, n bigint"
    )
    assert len(table.read(among=updates_df).inputFiles()) == 2
    table.accumulate(updates_df, add_up)
    assert "SortMergeJoin" not in get_physical_plan(table.read())
    assert dict(table.read().collect()) == expected | {-1: 5, 7: 6, 10**9: 5}

    table.accumulate(updates_df, add_up)
    assert len(
        range_files - set(table.read().inputFiles())
    ) == 2 and "Exchange" not in get_physical_plan(table.read())
    table.accumulate(updates_df.selectExpr("key + 30000 AS key", "n"), add_up)
    updated_totals = {-1: 10, 7: 11, 10**9: 10, 29_999: 6, 30_007: 6, 10**9 + 30_000: 5}
    assert to_sorted_rows(table.read()) == sorted((expected | updated_totals).items())


def test_next_snapshot_excludes_expired_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], snapshot_every=1, range_bytes=3_000, clock="n"
    )
    table.publish(spark.range(1_000).selectExpr("id AS key", "id AS n"), 0)
    table.publish(
        spark.range(990, 1_010).selectExpr("id AS key", "id AS n"),
        1,
        expire_before=1_000,
    )
    assert to_sorted_rows(table.read().select("key")) == [
        (key,) for key in range(1_000, 1_010)
    ]


def test_file_operations_per_version_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    call_counts = Counter()

    def count_calls(operation):
        return lambda *args: call_counts.update([version]) or operation(*args)

    monkeypatch.delattr(FileSystem, "names_in")
    for name in ("exists", "read_json", "write_json", "size"):
        monkeypatch.setattr(FileSystem, name, count_calls(getattr(FileSystem, name)))
    for version in range(12):
        table.accumulate(
            create_local_dataframe(spark, [("a", 1)], SCHEMA), add_up, version
        )
    assert [call_counts[v] for v in (3, 4, 5)] == [call_counts[v] for v in (9, 10, 11)]
    assert to_sorted_rows(table.read()) == [("a", 12)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 5_000])
def test_count_sequential_files_has_logarithmic_probe_count(count):
    probes = []
    assert (
        count_sequential_files(lambda index: probes.append(index) or index < count)
        == count
    )
    assert len(probes) <= 2 * count.bit_length() + 1


def test_risk_table_loads_are_idempotent_across_restarts(
    spark, tmp_path, odd, odd_rows
):
    loads = split_rows(odd_rows["card_transactions"], 5, 400)
    for index in (0, 1, 0, 2, 2):
        load_df = create_local_dataframe(
            spark, loads[index], SCHEMAS["card_transactions"]
        )
        add_load_to_risk_table(
            get_risk_table(spark, str(tmp_path)), f"load {index}", load_df
        )
    expected = query_duckdb(
        odd, f"FROM ({TERMINAL_RISK}) WHERE terminal_id IS NOT NULL"
    )
    assert_same_rows(
        cast_percent_to_float(get_risk_table(spark, str(tmp_path)).read()), expected
    )


class TestDailyTable:
    DAY = date(2024, 3, 2)

    @pytest.fixture
    def table(self, spark, tmp_path, odd) -> DailyTable:
        table = DailyTable(spark, str(tmp_path / "days"))
        table.create(read_table(spark, odd, "card_transactions"))
        return table

    def other_days(self, table: DailyTable) -> list[dict]:
        partition_dirs = sorted(Path(table.path).glob("tx_date=*"))
        return [
            get_file_mtimes(path)
            for path in partition_dirs
            if path.name != f"tx_date={self.DAY}"
        ]

    @pytest.mark.parametrize("kept", ["tx_fraud = 1", "false"])
    def test_replace_day_leaves_other_partitions_unchanged(self, table, kept):
        mtimes_before = self.other_days(table)
        expected = table.read_day(self.DAY).where(kept).toArrow()
        for _ in range(2):
            table.replace_day(self.DAY, table.read_day(self.DAY).where(kept))
            assert_same_rows(table.read_day(self.DAY), expected)
        assert self.other_days(table) == mtimes_before

    def test_replace_day_rejects_rows_from_other_days(self, table):
        with pytest.raises(ValueError, match="aren't from 2024-03-02"):
            table.replace_day(self.DAY, table.read())

    def test_read_day_uses_partition_pruning(self, table):
        assert re.search(
            r"PartitionFilters: \[.*2024-03-02",
            get_physical_plan(table.read_day(self.DAY), "formatted"),
        )


class TestRunLog:
    def test_retried_and_overlapping_appends_add_no_duplicates(
        self, spark, tmp_path, odd, odd_rows
    ):
        log = RunLog(spark, str(tmp_path))
        metrics = odd_rows["run_metrics"]
        for _ in range(2):
            log.append_runs(
                create_local_dataframe(
                    spark, odd_rows["model_runs"] * 2, SCHEMAS["model_runs"]
                )
            )
        for rows in (metrics[:200], metrics[150:], metrics[:200]):
            mtimes_before = get_file_mtimes(tmp_path)
            log.append_metrics(
                create_local_dataframe(spark, rows, SCHEMAS["run_metrics"])
            )
            assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        expected_sql = "SELECT DISTINCT experiment_id, run_metrics.* FROM run_metrics JOIN model_runs USING (run_id)"
        assert_same_rows(log.metrics_by_experiment(), query_duckdb(odd, expected_sql))
        assert sorted(log.runs().collect()) == sorted(
            read_table(spark, odd, "model_runs").collect()
        )

    def test_metric_history_skips_nulls_and_preserves_steps(self, spark, tmp_path):
        log = RunLog(spark, str(tmp_path))
        with log.run("trial", {"depth": 3}) as run:
            for _ in range(2):
                run.log_values({"loss": [0.5, None, 0.5]})
        assert to_sorted_rows(log.metrics().drop("logged_at")) == [
            (run.run_id, "loss", 0.5, step) for step in (0, 2)
        ]

    def test_run_is_logged_on_entry_and_finalized_on_exit(self, spark, tmp_path):
        log = RunLog(spark, str(tmp_path))

        def get_run_states() -> list[tuple]:
            return [
                (run.run_status, dict(run.params), bool(run.ended_at))
                for run in log.runs().collect()
            ]

        with pytest.raises(KeyError), log.run("trial", {"depth": 3}) as run:
            assert get_run_states() == [("RUNNING", {"depth": "3"}, False)]
            run.log_params(width=4, unknown=None)
            assert get_run_states() == [
                ("RUNNING", {"depth": "3", "width": "4"}, False)
            ]
            raise KeyError("lost")
        assert get_run_states() == [
            ("FAILED", {"depth": "3", "width": "4", "error": "KeyError: 'lost'"}, True)
        ]


def test_latest_published_model_is_active(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        model_store.in_service()
    first = LinearModel(0.1, (1.0, 2.0, 3.0, 4.0))
    second = LinearModel(-1e-300, (0.0, 0.0, 0.0, 1 / 3))
    assert (model_store.publish(first), model_store.publish(second)) == (1, 2)
    assert (
        model_store.in_service(),
        model_store.in_service(1),
        model_store.in_service(2),
    ) == (second, first, second)


def test_rollback_persists_until_another_model_is_activated(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    for intercept in (1.0, 2.0):
        model_store.publish(LinearModel(intercept, (0.0,) * 4))
    assert roll_back(model_store, 1) == 2
    with pytest.raises(LookupError, match="No model 7"):
        roll_back(model_store, 7)
    assert (
        ModelStore(spark, str(tmp_path)).in_service().intercept,
        model_store.in_service(2).intercept,
    ) == (1.0, 2.0)
    assert (
        model_store.publish(LinearModel(3.0, (0.0,) * 4))
        == model_store.id_in_service()
        == model_store.table().count()
        == 3
    )


def test_read_hourly_files_rejects_mismatched_header(spark, tmp_path):
    columns = [
        "station_id",
        "reading_id",
        *(field.split()[0] for field in SCHEMAS["rental_hours"].split(",")[2:]),
    ]
    (tmp_path / "swapped.csv").write_text(",".join(columns) + "\n1,2" + "," * 14)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_hourly_files(spark, str(tmp_path)).collect()
