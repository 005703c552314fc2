"""Retrieval, serving and materialization of customer order features."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparkrisk.frames import collect_aggregates
from sparkrisk.jobs.features import (
    CUSTOMER,
    DAILY_SALES,
    ONLINE_COLUMNS,
    ORDER_FIELDS,
    RECENT_SALES,
    backfill,
    export_source,
    upsert_online_features,
    get_online_table,
    build_order_source,
    build_order_feature_store,
    serve_and_log,
    serve_online,
)
from sparkrisk.operators.feature_store import FeatureStore
from sparkrisk.operators.joins import lookup_join
from sparkrisk.operators.loads import compute_load_boundaries
from sparkrisk.scratch import create_scratch_folder
from sparkrisk.sources.tables import read_table, stream_table
from sparkrisk.sources.warehouse import SparkWarehouse
from sparkrisk.streaming.aggregates import track_latest_features
from sparkrisk.streaming.runner import run_available

# Default as-of timestamp for the snapshot and serving reports.
SNAPSHOT_TIME = datetime(2024, 3, 30, 18, tzinfo=timezone.utc)

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def export_feature_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order items from the warehouse to a Parquet feature source and return it."""
    warehouse = SparkWarehouse(
        {"order_items": read_table(spark, data_dir, "order_items")}
    )
    return export_source(
        spark,
        warehouse,
        "SELECT * FROM {order_items}",
        f"{create_scratch_folder(spark, 'export')}/orders",
    )


def customer_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items of all requested customers, for auditing retrieved features."""
    customers_df = (
        read_table(spark, data_dir, "feature_requests").select("customer_id").distinct()
    )
    return lookup_join(
        read_table(spark, data_dir, "order_items"),
        customers_df,
        ["customer_id"],
        "left_semi",
    )


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time correct training set from the daily feature view and the pre-tax cost."""
    features = [
        "daily:order_qty_cnt",
        "daily:order_cost_with_tax_amt",
        "net:order_cost_without_tax_amt",
    ]
    return _build_feature_store(spark, data_dir).historical(
        read_table(spark, data_dir, "feature_requests"), features
    )


def features_from_two_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily and hourly feature views to one entity DataFrame, applying each view's TTL."""
    fields = {
        "ts": "order_item_work_dt",
        "qty": "order_qty_cnt",
        "cost": "order_cost_with_tax_amt",
    }
    features = {
        f"{view}_{alias}": f"{view}:{name}"
        for view in ("daily", "hourly")
        for alias, name in fields.items()
    }
    requests_df = read_table(spark, data_dir, "feature_requests").drop("tax_value")
    return (
        _build_feature_store(spark, data_dir)
        .historical(requests_df, features)
        .select("lookup_id", *features)
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups that find a fresh feature per view and day, to help evaluate the TTLs."""
    return _build_feature_store(spark, data_dir).coverage(
        read_table(spark, data_dir, "feature_requests")
    )


def latest_features(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest unexpired feature values per customer in each stored view."""
    columns = ["customer_id", "order_item_id", "order_item_work_dt", *ORDER_FIELDS]
    views = _build_feature_store(spark, data_dir).stored_views
    snapshots = [
        view.current(now).select(lit(view.name).alias("view_name"), *columns)
        for view in views
    ]
    return reduce(DataFrame.unionByName, snapshots)


def serve_feature_service(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Serve current customer features for each request and return the logged responses."""
    requests_df = read_table(spark, data_dir, "feature_requests").drop(
        "event_timestamp"
    )
    return serve_and_log(
        _build_feature_store(spark, data_dir),
        DAILY_SALES,
        requests_df,
        now,
        create_scratch_folder(spark, "served"),
    )


def serve_from_online_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests using only the online table: after each of two daily upserts, and again 12 hours later."""
    order_items_df = read_table(spark, data_dir, "order_items")
    event_time = col("order_item_work_dt")
    requests_df = read_table(spark, data_dir, "feature_requests").drop(
        "event_timestamp"
    )
    online_table = get_online_table(spark, create_scratch_folder(spark, "online"))
    log_folder = create_scratch_folder(spark, "served")

    def serve_at(now: datetime) -> DataFrame:
        served_df = serve_online(
            online_table,
            RECENT_SALES,
            requests_df.withColumn("served_at", lit(now)),
            now,
            log_folder,
        )
        return served_df.select("served_at", "lookup_id", *RECENT_SALES.features)

    day_before = SNAPSHOT_TIME - timedelta(days=1)
    upsert_online_features(order_items_df.where(event_time <= day_before), online_table)
    first_responses_df = serve_at(day_before)
    upsert_online_features(
        order_items_df.where((event_time > day_before) & (event_time <= SNAPSHOT_TIME)),
        online_table,
    )
    return first_responses_df.union(serve_at(SNAPSHOT_TIME)).union(
        serve_at(SNAPSHOT_TIME + timedelta(hours=12))
    )


def materialize_online_features(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Backfill the online table with each customer's latest features, loading incrementally by creation time."""
    order_items_df = read_table(spark, data_dir, "order_items")
    created_micros_expr = "unix_micros(order_item_create_dt)"
    online_table = get_online_table(spark, create_scratch_folder(spark, "online"))
    max_created_micros = collect_aggregates(
        order_items_df, last=f"coalesce(max({created_micros_expr}), 0)"
    )["last"]
    for cutoff_micros in [
        *compute_load_boundaries(order_items_df, created_micros_expr, n_loads),
        max_created_micros,
    ]:
        backfill(
            order_items_df,
            online_table,
            _EPOCH + timedelta(microseconds=min(cutoff_micros, max_created_micros)),
        )
    return online_table.read()


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order items into the online table and return each customer's latest features."""
    source = build_order_source(
        stream_table(spark, data_dir, "order_items").select(ONLINE_COLUMNS)
    )
    online_table = get_online_table(spark, create_scratch_folder(spark, "online"))
    run_available(
        track_latest_features(source, CUSTOMER, online_table),
        create_scratch_folder(spark, "progress"),
    )
    return online_table.read().drop("order_item_create_dt")


def _build_feature_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    return build_order_feature_store(read_table(spark, data_dir, "order_items"))
