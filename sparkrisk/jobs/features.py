"""Customer order feature definitions, and jobs to export, serve and materialize them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkrisk.files import escape_glob, overwrite_parquet
from sparkrisk.operators.feature_store import (
    Entity,
    FeatureService,
    FeatureSource,
    FeatureStore,
    FeatureView,
    OnDemandView,
    RequestInput,
)
from sparkrisk.schemas import SCHEMAS, to_ddl
from sparkrisk.session import configure, to_utc
from sparkrisk.sources.batch_log import BatchLog, random_id
from sparkrisk.sources.keyed_table import KeyedTable
from sparkrisk.sources.warehouse import Warehouse

CUSTOMER = Entity("customer", ("customer_id",))
ORDER_FIELDS = {"order_qty_cnt": "bigint", "order_cost_with_tax_amt": "float"}
TAX = RequestInput("tax", {"tax_value": "float"})
DAILY_SALES = FeatureService(
    "daily_sales", ("daily:order_qty_cnt", "net:order_cost_without_tax_amt")
)
RECENT_SALES = FeatureService(
    "recent_sales",
    {
        "order_qty_cnt": "daily:order_qty_cnt",
        "order_cost_without_tax_amt": "net:order_cost_without_tax_amt",
        "hourly_qty": "hourly:order_qty_cnt",
        "hourly_cost": "hourly:order_cost_with_tax_amt",
    },
)

ONLINE_COLUMNS = [
    "customer_id",
    "order_item_create_dt",
    "order_item_id",
    "order_item_work_dt",
    *ORDER_FIELDS,
]

_FILE_METADATA_FIELDS = {
    "path": "string",
    "length": "bigint",
    "modificationTime": "timestamp",
}

_log = logging.getLogger(__name__)


def cost_without_tax(inputs: Mapping[str, Column]) -> dict[str, Column]:
    """Compute the on-demand net order cost, using the tax rate supplied in the request."""
    cost = inputs["order_cost_with_tax_amt"].cast("double")
    tax_rate = inputs["tax_value"].cast("double")
    return {"order_cost_without_tax_amt": cost * (1 - tax_rate)}


def build_order_source(
    order_items: DataFrame, newest_only: bool = False
) -> FeatureSource:
    """Build a feature source from order items. On event-time ties, the item created later wins as a correction."""
    return FeatureSource(
        order_items,
        "order_item_work_dt",
        ("order_item_create_dt", "order_item_id"),
        newest_only,
    )


def build_order_feature_store(
    order_items: DataFrame, newest_only: bool = False
) -> FeatureStore:
    """Build a store with ``daily``, ``hourly`` and ``net`` (cost without tax) views of each customer's latest order."""
    source = build_order_source(order_items, newest_only)
    daily = FeatureView("daily", CUSTOMER, source, ORDER_FIELDS, timedelta(days=1))
    hourly = FeatureView("hourly", CUSTOMER, source, ORDER_FIELDS, timedelta(hours=1))
    net = OnDemandView(
        "net", [daily, TAX], {"order_cost_without_tax_amt": "double"}, cost_without_tax
    )
    return FeatureStore([daily, hourly, net])


def export_source(
    spark: SparkSession, warehouse: Warehouse, sql: str, path: str
) -> DataFrame:
    """Export the full result of a warehouse query as a Parquet feature source, overwriting any previous export."""
    df = warehouse.query(spark, sql)
    overwrite_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def serve_and_log(
    store: FeatureStore,
    service: FeatureService,
    requests: DataFrame,
    now: datetime,
    log_folder: str,
) -> DataFrame:
    """Serve the requests, append the responses to the service's log and return the rows logged by this call."""
    log = BatchLog(requests.sparkSession, f"{log_folder}/{service.name}")
    batch_id = random_id()
    log.write(
        store.serve(service, requests, now), batch_id, {"served_at": now.isoformat()}
    )
    return log.read([batch_id]).drop("batch")


def get_online_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the online table, which holds the latest ``ONLINE_COLUMNS`` for each customer."""
    return KeyedTable(spark, folder, CUSTOMER.join_keys)


def serve_online(
    table: KeyedTable,
    service: FeatureService,
    requests: DataFrame,
    now: datetime,
    log_folder: str,
) -> DataFrame:
    """Run ``serve_and_log`` using only the online table. Values expired as of ``now`` are served as null."""
    online_features = table.read(among=requests.select(*table.keys).distinct())
    return serve_and_log(
        build_order_feature_store(online_features, newest_only=True),
        service,
        requests,
        now,
        log_folder,
    )


def materialize(source_path: str, table: KeyedTable) -> None:
    """Incrementally load new feature source files into the online table.

    Files are identified by path, size and modification time, so late-arriving rows are picked up regardless of their
    timestamps. Files are marked as loaded after their rows are written, and retrying an interrupted load is idempotent.
    """
    spark = table.spark
    file_log = BatchLog(table.spark, f"{table.folder}/files")
    source_files = (
        configure(spark)
        .read.format("binaryFile")
        .load(source_path)
        .select(*_FILE_METADATA_FIELDS)
    )
    new_files = source_files.join(
        file_log.read(empty_schema=to_ddl(_FILE_METADATA_FIELDS)),
        list(_FILE_METADATA_FIELDS),
        "left_anti",
    ).toArrow()
    if not len(new_files):
        _log.info("%s already holds all files of %s", table.folder, source_path)
        return
    paths = map(escape_glob, new_files["path"].to_pylist())
    upsert_online_features(
        spark.read.schema(SCHEMAS["order_items"]).parquet(*paths),
        table,
        table.progress(),
    )
    file_log.write(
        spark.createDataFrame(new_files, source_files.schema).coalesce(1),
        file_log.latest() + 1,
    )


def upsert_online_features(
    order_items: DataFrame, table: KeyedTable, progress: str | None = None
) -> None:
    """Upsert order items into the online table. An older record never overwrites a newer one."""
    source = build_order_source(order_items.select(ONLINE_COLUMNS))
    table.upsert(
        source.facts_about(CUSTOMER), precedence=source.recency, progress=progress
    )


def backfill(
    order_items: DataFrame, table: KeyedTable, created_through: datetime
) -> None:
    """Load the next time range from an immutable archive. Use ``materialize`` for sources that still receive data.

    The table stores a high-water mark, and only rows created after it are read. Rows with a null creation time are
    included in the first load.
    """
    created_at = col("order_item_create_dt")
    created_through = to_utc(created_through)
    watermark = table.progress()
    if watermark is None:
        load_filter = created_at.isNull() | (created_at <= created_through)
    elif (watermark_ts := datetime.fromisoformat(watermark)) < created_through:
        load_filter = (created_at > watermark_ts) & (created_at <= created_through)
    else:
        _log.info(
            "%s already holds the lines created through %s", table.folder, watermark
        )
        return
    upsert_online_features(
        order_items.where(load_filter), table, created_through.isoformat()
    )
