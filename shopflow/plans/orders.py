"""Queries over orders: first-order flags, stored state, order and state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc
from shopflow.operators import orders as ops
from shopflow.plans import changes, inputs
from shopflow.schemas import ORDER_TABLE, USER_STATE
from shopflow.sources import store
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

ORDER_UPSERT_COLUMNS = [
    "id", "user_id", "consignee_tel", "total_amount", "create_time", "create_date", "create_hour", "if_first_order",
]


def flagged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Parsed orders with the first-order flag checked against the stored state."""
    flagged = ops.first_order_flag(inputs.orders(spark, root))
    return ops.user_state_lookup(flagged, inputs.ordered_users(spark, root))


def first_order_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest order within the feed."""
    return ops.first_order_flag(inputs.orders(spark, root)).select("id", "user_id", "create_time", "if_first_order")


def user_state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First-order flags after consulting the stored state."""
    return flagged_orders(spark, root).select("id", "user_id", "known", "if_first_order")


def merge_orders(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Keyed merge on order id; the later arrival replaces a stored copy."""
    store.merge_into(
        spark, path, rows, ORDER_TABLE, ["id"], ["create_date"], [-F.unix_micros("arrival_ts")],
        stored_wins_ties=True,
    )


def merge_state(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Write-once merge on user_id: a stored row is never replaced."""
    store.insert_new(spark, path, rows, USER_STATE, ["user_id"], ["bucket"])


def seed_state(spark: SparkSession, path: str, ordered_users: DataFrame) -> None:
    merge_state(spark, path, ordered_users.withColumn("bucket", ops.state_bucket(F.col("user_id"))))


def order_upsert(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """The order table after upserting every delivered copy, in batches by arrival time.

    The last batch is applied twice, as after a restart, which leaves the table as it is.
    """
    path = new_run_dir(spark, "order_upsert") + "/orders"
    flags = flagged_orders(spark, root).select("id", "if_first_order")
    copies = cdc.order_copies(inputs.messages(spark, root, "order_info")).join(flags, "id").persist()
    try:
        first, last = copies.agg(*[F.unix_micros(f("arrival_ts")) for f in (F.min, F.max)]).first()
        if first is not None:
            span = (last - first) // batches + 1
            number = F.floor((F.unix_micros("arrival_ts") - first) / span)
            for batch in [*range(batches), batches - 1]:
                merge_orders(spark, path, copies.where(number == batch))
    finally:
        copies.unpersist()
    return store.read_keyed(spark, path, ORDER_TABLE).select(*ORDER_UPSERT_COLUMNS)


def user_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The state table after recording each new buyer's first order."""
    path = new_run_dir(spark, "user_state") + "/state"
    seed_state(spark, path, inputs.ordered_users(spark, root))
    merge_state(spark, path, ops.new_state_rows(flagged_orders(spark, root)))
    return store.read_keyed(spark, path, USER_STATE).select("user_id", "if_first_order", "first_order_id")


def first_order_daily(spark: SparkSession, root: str) -> DataFrame:
    """First orders per day and province."""
    return ops.first_order_daily(flagged_orders(spark, root))


def province_sales(spark: SparkSession, root: str, day: str = inputs.REPORT_DATE) -> DataFrame:
    """Orders and amount per province on the report date."""
    day_orders = inputs.orders(spark, root).where(F.col("create_date") == F.lit(day).cast("date"))
    return ops.province_sales(day_orders, inputs.provinces(spark, root))


def order_payment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders created per day and how many of them were paid, how much and how fast."""
    payments = cdc.payments(read_table(spark, root, "db_changes"))
    return ops.order_payment_daily(inputs.orders(spark, root), payments)


# Reference SQL (DuckDB): first-order flags after consulting the stored state.
USER_STATE_LOOKUP_SQL = (
    "WITH f AS (" + changes.FIRST_ORDER_FLAG_SQL + "), "
    "k AS (SELECT user_id, any_value(first_order_id) AS fo FROM ordered_users WHERE if_first_order = '1' GROUP BY user_id) "
    "SELECT f.id, f.user_id, k.user_id IS NOT NULL AS known, "
    "CASE WHEN k.user_id IS NOT NULL AND f.id = k.fo THEN '1' WHEN k.user_id IS NOT NULL THEN '0' "
    "ELSE f.if_first_order END AS if_first_order FROM f LEFT JOIN k ON f.user_id = k.user_id"
)

# Reference SQL: orders and amount per province on 2024-01-15.
PROVINCE_SALES_SQL = (
    "WITH p AS (" + changes.PARSE_ORDER_SQL + ") "
    "SELECT p.province_id, pr.name, count(*) AS orders, "
    "CAST(sum(CAST(p.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount "
    "FROM p LEFT JOIN provinces AS pr ON TRY_CAST(p.province_id AS BIGINT) = pr.province_id "
    "WHERE p.create_date = DATE '2024-01-15' GROUP BY p.province_id, pr.name"
)

# Reference SQL: first orders per creation day and province.
FIRST_ORDER_DAILY_SQL = (
    "WITH lk AS (" + USER_STATE_LOOKUP_SQL + "), p AS (" + changes.PARSE_ORDER_SQL + ") "
    "SELECT p.create_date, p.province_id, count(*) AS orders, "
    "count(*) FILTER (WHERE lk.if_first_order = '1') AS first_orders, "
    "coalesce(CAST(sum(CAST(p.total_amount AS DECIMAL(18, 2))) FILTER (WHERE lk.if_first_order = '1') AS DOUBLE), 0.0) "
    "AS first_amount FROM p JOIN lk ON lk.id = p.id GROUP BY p.create_date, p.province_id"
)

# Reference SQL: the order table after upserting every parsed order.
ORDER_UPSERT_SQL = (
    "WITH lk AS (" + USER_STATE_LOOKUP_SQL + "), p AS (" + changes.PARSE_ORDER_SQL + ") "
    "SELECT p.id, p.user_id, p.consignee_tel, p.total_amount, p.create_time, p.create_date, p.create_hour, "
    "lk.if_first_order FROM p JOIN lk ON lk.id = p.id"
)

# Reference SQL: stored state plus one row per new first buyer.
USER_STATE_UPSERT_SQL = (
    "WITH lk AS (" + USER_STATE_LOOKUP_SQL + ") "
    "SELECT user_id, if_first_order, first_order_id FROM ordered_users UNION ALL "
    "SELECT user_id, '1', id FROM lk WHERE if_first_order = '1' AND user_id IS NOT NULL "
    "AND user_id NOT IN (SELECT user_id FROM ordered_users)"
)

# Reference SQL: paid orders per creation day.
ORDER_PAYMENT_DAILY_SQL = (
    "WITH p AS (" + changes.PARSE_ORDER_SQL + "), "
    "pay AS (SELECT change_id, u.ordinality AS row_no, arrival_ts, map_from_entries(u.r.after) AS f "
    "FROM db_changes, unnest(rows) WITH ORDINALITY AS u(r, ordinality) "
    "WHERE database = 'shopdb' AND entry_type = 'ROWDATA' AND len(rows) > 0 AND table_name = 'payment_info' "
    "AND event_type = 'INSERT' AND len(u.r.after) > 0), "
    "one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY f['id'] ORDER BY arrival_ts, change_id, row_no) "
    "AS rn FROM pay WHERE f['id'] IS NOT NULL) WHERE rn = 1), "
    "po AS (SELECT f['order_id'] AS order_id, min(CASE WHEN regexp_full_match(f['payment_time'], "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f['payment_time'], '%Y-%m-%d %H:%M:%S') END) AS paid_at, "
    "sum(CAST(CASE WHEN regexp_full_match(trim(f['total_amount'], E' \\t\\n\\r'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN trim(f['total_amount'], E' \\t\\n\\r') END AS DECIMAL(18, 2))) AS paid_amount FROM one GROUP BY 1) "
    "SELECT p.create_date, count(*) AS orders, count(po.order_id) AS paid_orders, "
    "coalesce(CAST(sum(po.paid_amount) AS DOUBLE), 0.0) AS paid_amount, count(po.order_id) / count(*) AS pay_rate, "
    "avg(CASE WHEN po.order_id IS NOT NULL THEN (epoch(po.paid_at) - epoch(strptime(p.create_time, '%Y-%m-%d %H:%M:%S'))) / 60.0 END) "
    "AS avg_minutes_to_pay FROM p LEFT JOIN po ON po.order_id = p.id GROUP BY p.create_date"
)
