"""DuckDB reference queries for ``features``."""

_SNAPSHOT_TIME = "TIMESTAMP '2024-03-30 18:00:00'"
_VIEW_TTLS = "(VALUES ('daily', INTERVAL 24 HOUR), ('hourly', INTERVAL 1 HOUR)) lifetimes(view_name, lifetime)"
_FEATURE_COLUMNS = (
    "order_item_id, order_item_work_dt, order_qty_cnt, order_cost_with_tax_amt"
)
_COST_WITHOUT_TAX = "order_cost_with_tax_amt::DOUBLE * (1 - tax_value::DOUBLE) AS order_cost_without_tax_amt"


def _latest_records_sql(partition_by: str, condition: str = "true") -> str:
    return f"""
    SELECT * FROM order_items WHERE customer_id IS NOT NULL AND order_item_work_dt IS NOT NULL AND {condition}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {partition_by} ORDER BY order_item_work_dt DESC, order_item_create_dt DESC NULLS LAST, order_item_id DESC
    )
    """


_ASOF_MATCHES = f"""
SELECT lookup_id, {_FEATURE_COLUMNS}, event_timestamp - order_item_work_dt AS age
FROM feature_requests r ASOF JOIN ({_latest_records_sql("customer_id, order_item_work_dt")}) o
    ON r.customer_id = o.customer_id AND event_timestamp >= order_item_work_dt
"""

ORDER_LINES = "SELECT * FROM order_items"

REQUESTED_CUSTOMERS_ORDERS = "SELECT * FROM order_items WHERE customer_id IN (SELECT customer_id FROM feature_requests)"

HISTORICAL_FEATURES = f"""
SELECT r.*, order_qty_cnt, order_cost_with_tax_amt, {_COST_WITHOUT_TAX}
FROM feature_requests r LEFT JOIN (FROM ({_ASOF_MATCHES}) WHERE age <= INTERVAL 24 HOUR) USING (lookup_id)
"""

FEATURES_OF_BOTH_VIEWS = f"""
SELECT lookup_id,
    d.order_item_work_dt AS daily_ts, d.order_qty_cnt AS daily_qty, d.order_cost_with_tax_amt AS daily_cost,
    h.order_item_work_dt AS hourly_ts, h.order_qty_cnt AS hourly_qty, h.order_cost_with_tax_amt AS hourly_cost
FROM feature_requests
LEFT JOIN (FROM ({_ASOF_MATCHES}) WHERE age <= INTERVAL 24 HOUR) d USING (lookup_id)
LEFT JOIN (FROM ({_ASOF_MATCHES}) WHERE age <= INTERVAL 1 HOUR) h USING (lookup_id)
"""

FEATURE_COVERAGE = f"""
SELECT view_name, event_timestamp::DATE AS request_date, count(*) AS n_lookups,
    count(*) FILTER (age <= lifetime) AS n_fresh, count(*) FILTER (age > lifetime) AS n_expired,
    count(*) FILTER (age IS NULL) AS n_unknown
FROM feature_requests LEFT JOIN ({_ASOF_MATCHES}) USING (lookup_id), {_VIEW_TTLS} GROUP BY ALL
"""

UNEXPIRED_FEATURES = f"""
SELECT view_name, customer_id, {_FEATURE_COLUMNS}
FROM ({_latest_records_sql("customer_id", f"order_item_work_dt <= {_SNAPSHOT_TIME}")}), {_VIEW_TTLS}
WHERE order_item_work_dt >= {_SNAPSHOT_TIME} - lifetime
"""

SERVED_FEATURES = f"""
SELECT lookup_id, customer_id, tax_value, order_qty_cnt, {_COST_WITHOUT_TAX}
FROM feature_requests LEFT JOIN (FROM ({UNEXPIRED_FEATURES}) WHERE view_name = 'daily') USING (customer_id)
"""


def _online_features_sql(served_at: str, loaded_through: str) -> str:
    online_table_sql = _latest_records_sql(
        "customer_id", f"order_item_work_dt <= {loaded_through}"
    )
    within_hourly_ttl = f"order_item_work_dt >= {served_at} - INTERVAL 1 HOUR"
    return f"""
    SELECT {served_at} AS served_at, lookup_id, order_qty_cnt, {_COST_WITHOUT_TAX},
        if({within_hourly_ttl}, order_qty_cnt, NULL) AS hourly_qty,
        if({within_hourly_ttl}, order_cost_with_tax_amt, NULL) AS hourly_cost
    FROM feature_requests
    LEFT JOIN (FROM ({online_table_sql}) WHERE order_item_work_dt >= {served_at} - INTERVAL 24 HOUR) USING (customer_id)
    """


_DAY_BEFORE = f"({_SNAPSHOT_TIME} - INTERVAL 1 DAY)"

ONLINE_FEATURES = " UNION ALL ".join(
    _online_features_sql(*timestamps)
    for timestamps in (
        (_DAY_BEFORE, _DAY_BEFORE),
        (_SNAPSHOT_TIME, _SNAPSHOT_TIME),
        (f"({_SNAPSHOT_TIME} + INTERVAL 12 HOUR)", _SNAPSHOT_TIME),
    )
)

ONLINE_TABLE = f"SELECT customer_id, order_item_create_dt, {_FEATURE_COLUMNS} FROM ({_latest_records_sql('customer_id')})"

LATEST_FEATURES = f"SELECT customer_id, {_FEATURE_COLUMNS} FROM ({ONLINE_TABLE})"
