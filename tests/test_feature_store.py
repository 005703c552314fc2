"""Tests for feature definition, retrieval, serving and materialization."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from sparkrisk.frames import create_local_dataframe
from sparkrisk.jobs.features import (
    CUSTOMER,
    DAILY_SALES,
    RECENT_SALES,
    TAX,
    backfill,
    export_source,
    upsert_online_features,
    materialize,
    get_online_table,
    build_order_source,
    build_order_feature_store,
    serve_and_log,
    serve_online,
)
from sparkrisk.operators.feature_store import (
    Entity,
    FeatureSource,
    FeatureStore,
    FeatureView,
    OnDemandView,
)
from sparkrisk.plans import features_sql
from sparkrisk.plans.features import SNAPSHOT_TIME, materialize_online_features
from sparkrisk.sources.batch_log import BatchLog
from sparkrisk.sources.tables import read_table
from sparkrisk.sources.warehouse import SparkWarehouse
from tests.compare import assert_same_rows, count_scans, query_duckdb, to_sorted_rows
from tests.odd_tables import BASE_TIME, write_parquet, write_tables


@pytest.fixture
def orders(spark, odd) -> DataFrame:
    return read_table(spark, odd, "order_items")


@pytest.fixture
def requests(spark, odd) -> DataFrame:
    return read_table(spark, odd, "feature_requests")


def test_view_without_ttl_returns_latest_record_as_of_request_time(
    orders, requests, odd_rows, any_size
):
    def get_latest_item_id(
        customer_id: int | None, as_of: datetime | None
    ) -> int | None:
        candidates = [
            (event_time, created_at or datetime.min, item_id)
            for item_id, order_customer_id, event_time, created_at, *_ in odd_rows[
                "order_items"
            ]
            if None not in (customer_id, as_of, event_time)
            and order_customer_id == customer_id
            and event_time <= as_of
        ]
        return max(candidates)[-1] if candidates else None

    view = FeatureView(
        "ever",
        CUSTOMER,
        build_order_source(orders),
        {"order_item_id": "bigint"},
        lifetime=None,
    )
    actual = (
        FeatureStore([view])
        .historical(requests, ["ever:order_item_id"])
        .select("lookup_id", "order_item_id")
    )
    assert dict(actual.collect()) == {
        row[0]: get_latest_item_id(*row[1:3]) for row in odd_rows["feature_requests"]
    }


def test_history_pruning_keeps_records_at_ttl_boundary(orders, requests, odd):
    timestamp_filter = "event_timestamp = TIMESTAMP '2024-03-30 18:00:00'"
    features = [
        "daily:order_qty_cnt",
        "daily:order_cost_with_tax_amt",
        "net:order_cost_without_tax_amt",
    ]
    actual = build_order_feature_store(orders).historical(
        requests.where(timestamp_filter), [*features, "daily:order_item_work_dt"]
    )
    expected = query_duckdb(
        odd, f"FROM ({features_sql.HISTORICAL_FEATURES}) WHERE {timestamp_filter}"
    )
    assert_same_rows(actual.drop("order_item_work_dt"), expected)
    assert (datetime(2024, 3, 29, 18),) in to_sorted_rows(
        actual.select("order_item_work_dt")
    )


def test_joins_views_with_different_sources_and_entities(spark):
    def make_view(name: str, join_keys: tuple[str, ...], *rows: tuple) -> FeatureView:
        source_df = create_local_dataframe(
            spark, rows, f"shop string, item int, at timestamp, {name} int"
        )
        return FeatureView(
            name,
            Entity(name, join_keys),
            FeatureSource(source_df, "at"),
            {name: "int"},
            timedelta(days=1),
        )

    later = BASE_TIME + timedelta(hours=30)
    stock = make_view(
        "stock", ("shop", "item"), ("a", 1, BASE_TIME, 10), ("a", 2, later, 20)
    )
    staff = make_view(
        "staff", ("shop",), ("a", None, BASE_TIME, 3), ("a", None, later, 4)
    )
    entity_rows = [
        ("a", 1, BASE_TIME),
        ("a", 1, later),
        ("a", 2, later),
        ("b", 1, later),
    ]
    entity_df = create_local_dataframe(
        spark, entity_rows, "shop string, item int, event_timestamp timestamp"
    )
    actual = FeatureStore([stock, staff]).historical(
        entity_df, ["stock:stock", "staff:staff"]
    )
    assert [row[3:] for row in to_sorted_rows(actual)] == [
        (10, 3),
        (None, 4),
        (20, 4),
        (None, None),
    ]


def test_on_demand_view_supports_pandas_udf(orders, requests):
    @pandas_udf("double")
    def as_percent(rates: pd.Series) -> pd.Series:
        return (100 * rates).round()

    view = OnDemandView(
        "shown",
        [TAX],
        {"percent": "int"},
        lambda inputs: {"percent": as_percent(inputs["tax_value"])},
    )
    actual = FeatureStore([view]).historical(requests, ["shown:percent"])
    assert {row.percent for row in actual.collect()} == {None, 0, 20, 100}


@pytest.mark.parametrize(
    ("fields", "error"),
    [({"colour": "string"}, ValueError), ({"item_name": "int"}, TypeError)],
)
def test_view_fields_are_validated_against_source_schema(orders, fields, error):
    with pytest.raises(error, match=next(iter(fields))):
        FeatureView(
            "wrong", CUSTOMER, build_order_source(orders), fields, timedelta(hours=1)
        )


@pytest.mark.parametrize(
    ("features", "dropped", "message"),
    [
        (["weekly:order_qty_cnt"], [], "Unknown feature"),
        (["daily:item_name"], [], "Unknown feature"),
        (["order_qty_cnt"], [], "Unknown feature"),
        (["daily:order_qty_cnt", "hourly:order_qty_cnt"], [], "two columns"),
        (["net:order_cost_without_tax_amt"], ["tax_value"], "tax_value"),
        (["daily:order_qty_cnt"], ["customer_id"], "customer_id"),
        (["daily:order_qty_cnt"], ["event_timestamp"], "event_timestamp"),
    ],
)
def test_invalid_feature_requests_are_rejected(
    orders, requests, features, dropped, message
):
    with pytest.raises(ValueError, match=message):
        build_order_feature_store(orders).historical(requests.drop(*dropped), features)


def test_service_log_appends_calls_with_only_served_features(
    spark, tmp_path, orders, requests
):
    for n_requests in (3, 5):
        batch_df = requests.where(col("lookup_id") < n_requests)
        assert (
            serve_and_log(
                build_order_feature_store(orders),
                DAILY_SALES,
                batch_df,
                SNAPSHOT_TIME,
                str(tmp_path),
            ).count()
            == n_requests
        )
    logged = BatchLog(spark, str(tmp_path / DAILY_SALES.name)).read()
    assert logged.count() == 8
    assert logged.columns == [
        *requests.columns,
        "order_qty_cnt",
        "order_cost_without_tax_amt",
        "batch",
    ]


def test_backfill_resumes_from_high_watermark(spark, tmp_path, orders, odd):
    cutoffs = [
        BASE_TIME,
        datetime(2024, 3, 30, 17),
        datetime(2024, 3, 30, 17),
        BASE_TIME,
        datetime(2025, 1, 1),
    ]
    for created_through in cutoffs:
        backfill(orders, get_online_table(spark, str(tmp_path)), created_through)
    table = get_online_table(spark, str(tmp_path))
    assert_same_rows(table.read(), query_duckdb(odd, features_sql.ONLINE_TABLE))
    assert table.latest_version() == 2
    assert (
        min(to_sorted_rows(table.changes.read([2]).select("order_item_create_dt")))[0]
        > cutoffs[1]
    )


def test_materialize_processes_late_arriving_files(spark, tmp_path):
    source_dir = tmp_path / "source"
    table = get_online_table(spark, str(tmp_path / "online"))
    source_dir.mkdir()
    rows_by_file = {
        "first": [(1, 1, BASE_TIME, BASE_TIME + timedelta(days=9), 1, 1.0, "")],
        "late [1] 100%": [
            (2, 2, BASE_TIME, None, 2, 1.0, ""),
            (3, 3, BASE_TIME, BASE_TIME, 3, 1.0, ""),
            (4, 1, BASE_TIME, BASE_TIME, 4, 1.0, ""),
        ],
    }
    for name, rows in rows_by_file.items():
        write_parquet(source_dir / f"{name}.parquet", "order_items", rows)
        for _ in range(2):
            materialize(str(source_dir), table)
    assert to_sorted_rows(table.read().select("customer_id", "order_qty_cnt")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert (table.latest_version(), table.changes.read([1]).count()) == (1, 3)


def test_online_serving_respects_ttl_without_scanning_source(spark, tmp_path, plans):
    order_item = (1, 5, BASE_TIME, None, 3, 10.0, "")
    request = (1, 5, None, 0.5)
    data_dir = write_tables(
        tmp_path, order_items=[order_item], feature_requests=[request]
    )
    table = get_online_table(spark, str(tmp_path / "online"))
    requests = read_table(spark, data_dir, "feature_requests")
    upsert_online_features(read_table(spark, data_dir, "order_items"), table)
    plans.clear()
    expected = {
        3_600: (3, 5.0, 3, 10.0),
        3_601: (3, 5.0, None, None),
        86_401: (None,) * 4,
    }
    for seconds, features in expected.items():
        served = serve_online(
            table,
            RECENT_SALES,
            requests,
            BASE_TIME + timedelta(seconds=seconds),
            str(tmp_path / "log"),
        )
        assert served.first()[4:] == features
    assert (
        count_scans(plans, "order_items") == 0 < count_scans(plans, "feature_requests")
    )
    assert spark.read.parquet(str(tmp_path / "log" / RECENT_SALES.name)).count() == 3


def test_backfill_handles_max_creation_timestamp(spark, tmp_path):
    order_items = [(i, i, BASE_TIME, datetime.max, 1, 1.0, "") for i in range(3)]
    assert (
        materialize_online_features(
            spark, write_tables(tmp_path, order_items=order_items)
        ).count()
        == 3
    )


def test_export_overwrites_previous_export(spark, tmp_path, orders):
    warehouse = SparkWarehouse({"lines": orders})
    for _ in range(2):
        exported = export_source(
            spark, warehouse, "SELECT * FROM {lines}", f"{tmp_path}/source"
        )
    assert_same_rows(exported, orders)


def test_export_does_not_overwrite_unrelated_data(spark, tmp_path, orders):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_source(
                spark,
                SparkWarehouse({"lines": orders}),
                "SELECT * FROM {lines}",
                str(path),
            )
    assert unrelated_file.read_text() == "keep me"
