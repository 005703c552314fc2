"""Tests for the operators that handle data skew and for the physical plans they produce."""

import re
from collections import Counter, defaultdict
from random import Random
from types import SimpleNamespace

import pytest

from sparkrisk.frames import create_local_dataframe
from sparkrisk.operators.joins import Lookup, lookup_join
from sparkrisk.operators.ordered import (
    group_sum,
    max_before,
    running_max,
    running_sum,
    with_running_aggregates,
)
from sparkrisk.operators.rows import deduplicate_by_max
from sparkrisk.plans import drift, evaluation, features, quality, transactions
from sparkrisk.scratch import get_shared_folder, store
from tests.compare import assert_same_rows, largest_task_share, get_physical_plan
from tests.odd_tables import BASE_TIME, write_tables


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed (id, key, rank, value) rows: about half share a hot key and a quarter have a null key."""
    rng = Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, str(row_id % 40)]),
            rng.choice([None, *range(30)]),
            value,
        )
        for row_id, value in enumerate(rng.choices([None, *range(-9, 99)], k=2_000))
    ]


@pytest.fixture
def rows(spark, lopsided):
    return store(
        create_local_dataframe(
            spark, lopsided, "id bigint, key string, rank int, value bigint"
        ).repartition(16)
    )


def test_running_aggregates_match_python_reference(rows, lopsided, any_size):
    expected = {}
    values_by_key = defaultdict(list)
    totals = Counter()
    for _, key, _, value in lopsided:
        totals[key] += value or 0
    for row_id, key, _, value in sorted(
        lopsided, key=lambda row: (-1 if row[2] is None else row[2], row[0])
    ):
        previous_max = max(values_by_key[key], default=None)
        values_by_key[key] += [] if value is None else [value]
        expected[row_id] = (
            sum(values_by_key[key]),
            totals[key],
            max(values_by_key[key], default=None),
            previous_max,
        )

    aggregates = {
        "so_far": running_sum,
        "total": group_sum,
        "highest": running_max,
        "before": max_before,
    }
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["rank", "id"],
        {name: agg("value") for name, agg in aggregates.items()},
    )
    assert {
        row[0]: row[1:] for row in result_df.select("id", *aggregates).collect()
    } == expected


def test_numbering_identical_rows_is_distributed_across_tasks(spark, as_if_huge):
    duplicates_df = spark.range(4_000).selectExpr(
        "'same' AS key", "double('nan') AS rank"
    )
    numbered_df = with_running_aggregates(
        duplicates_df, ["key"], ["rank"], {"position": running_sum("1")}
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(
        range(1, 4_001)
    )
    assert largest_task_share(numbered_df.where("position > 0")) < 0.2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, rows, any_size, how):
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    joined_df = lookup_join(rows, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, rows.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_lookup_above_broadcast_threshold_uses_sort_merge_join_without_skew(
    spark, as_if_huge, setting
):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(6_400, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    joined_df = lookup_join(
        skewed_df, spark.range(6_400).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("threshold", "n_rows", "join"),
    [
        ("1MB", 10_000, "BroadcastHashJoin"),
        ("100k", 10_000, "SortMergeJoin"),
        ("-1", 10, "BroadcastHashJoin"),
    ],
)
def test_lookup_join_respects_broadcast_threshold_except_for_tiny_tables(
    spark, setting, threshold, n_rows, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = get_physical_plan(lookup_join(spark.range(5), spark.range(n_rows), ["id"]))
    assert re.search(r"\w+Join", plan)[0] == join


def test_lookup_size_estimate_includes_string_lengths(spark):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 5000) AS text")
    assert Lookup.of(lookup_df, ["key"]).n_bytes > 50_000
    with pytest.raises(ValueError, match="text"):
        Lookup.of_at_most(10, lookup_df, ["key"])


def test_deduplication_uses_partial_aggregation_before_shuffle(rows):
    plan = get_physical_plan(deduplicate_by_max(rows, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("partial_max")


def test_confusion_metrics_scale_to_many_models(spark, tmp_path, any_size):
    rows = [
        (key, BASE_TIME, 1, 1, amount, 0, 0, label, 0)
        for key, (amount, label) in enumerate([(100.5, 0), (900.5, 1)])
    ]
    models = [
        (threshold, BASE_TIME, -float(threshold), 0.0, 0.0, 1.0, 0.0)
        for threshold in range(1_001)
    ]
    metrics_df = evaluation.confusion_metrics(
        spark, write_tables(tmp_path, card_transactions=rows, saved_models=models)
    )
    assert sorted(metrics_df.select("model_id", "fp", "tp").collect()) == [
        (n, n <= 100, n <= 900) for n in range(1_001)
    ]


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (transactions.terminal_risk, "GreaterThan(tx_amount,0.0)", "tx_datetime"),
        (
            quality.regression_quality,
            "GreaterThanOrEqual(dteday,2011-01-01)",
            "windspeed",
        ),
        (
            quality.batch_error_quantiles_approx,
            "GreaterThanOrEqual(dteday,2011-01-29)",
            "station_id",
        ),
        (drift.drift_histograms, "LessThanOrEqual(dteday,2011-02-21)", "weathersit"),
        (
            features.latest_features,
            "GreaterThanOrEqual(order_item_work_dt,",
            "item_name",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny, query, pushed, unread
):
    plan = get_physical_plan(query(spark, tiny), "formatted")
    assert pushed in plan
    assert unread not in plan


def test_scoring_does_not_shuffle_transactions(spark, tiny):
    assert "hashpartitioning" not in get_physical_plan(
        evaluation.score_transactions(spark, tiny)
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in store(spark.range(3)).inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
