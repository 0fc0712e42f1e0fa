"""Structured Streaming jobs and their bounded replays.

Each function here replays a folder of input tables through one streaming job
(``availableNow``: the input present at start, then stop) into a fresh folder of
the checkpoint root, and returns the job's table as read back.  Live deployments
call the ``start_*`` functions of :mod:`shopflow.streaming.jobs` with
``runner.LIVE_TRIGGER`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans import actives as _actives
from shopflow.plans import alerts as _alerts
from shopflow.plans import inputs
from shopflow.plans import sales as _sales
from shopflow.schemas import ALERT, DAU, DAU_COLUMNS, ORDER_TABLE, SALE, USER_STATE, USER_TABLE
from shopflow.sources import store
from shopflow.sources.tables import stream_table
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming import jobs
from shopflow.streaming.runner import replay_partitions, run_to_end

TOPIC_SCHEMA_LOGS = "log_offset bigint, value string, log_date date, arrival_ts timestamp, topic string, batch long"
TOPIC_SCHEMA_CHANGES = "change_id bigint, row_no int, value string, arrival_ts timestamp, topic string, batch long"


def log_intake(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the log feed through the intake job; return the published messages."""
    run = new_run_dir(spark, "log_intake")
    with replay_partitions(spark, root, "log_feed"):
        run_to_end(jobs.start_log_intake(stream_table(spark, root, "log_feed", max_files_per_trigger, spread=True), f"{run}/out", f"{run}/checkpoint"))
    topics = spark.read.schema(TOPIC_SCHEMA_LOGS).parquet(f"{run}/out/topics")
    return topics.select("log_offset", "topic", "value", "log_date")


def cdc_forward(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the change feed through the forwarding job; return the published messages."""
    run = new_run_dir(spark, "cdc_forward")
    with replay_partitions(spark, root, "db_changes"):
        run_to_end(jobs.start_cdc_forward(stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True), f"{run}/out", f"{run}/checkpoint"))
    topics = spark.read.schema(TOPIC_SCHEMA_CHANGES).parquet(f"{run}/out/topics")
    return topics.select("change_id", "row_no", "topic", "value", "arrival_ts")


def dau_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the log feed through the DAU job on top of the stored DAU table."""
    run = new_run_dir(spark, "dau_job")
    table = f"{run}/dau"
    with replay_partitions(spark, root, "log_feed"):
        store.merge_into(spark, table, inputs.stored_dau(spark, root), DAU, ["mid", "log_date"], ["log_date"], [F.col("ts")])
        run_to_end(jobs.start_dau(stream_table(spark, root, "log_feed", max_files_per_trigger, spread=True), table, f"{run}/checkpoint"))
    return store.read_keyed(spark, table, DAU).select(*DAU_COLUMNS)


ORDER_JOB_COLUMNS = [
    "id", "user_id", "province_id", "order_status", "consignee_tel", "total_amount", "create_time",
    "create_date", "create_hour", "if_first_order",
]


def order_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the change feed through the order job, starting from the stored first-order state."""
    from shopflow.operators.orders import state_bucket

    run = new_run_dir(spark, "order_job")
    seed = inputs.ordered_users(spark, root).withColumn("bucket", state_bucket(F.col("user_id")))
    with replay_partitions(spark, root, "db_changes"):
        store.insert_new(spark, f"{run}/out/state", seed, USER_STATE, ["user_id"], ["bucket"])
        run_to_end(jobs.start_orders(stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True), f"{run}/out", f"{run}/checkpoint"))
    return store.read_keyed(spark, f"{run}/out/orders", ORDER_TABLE).select(*ORDER_JOB_COLUMNS)


def coupon_alert_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the log feed through the alert job and close the last windows."""
    run = new_run_dir(spark, "coupon_alert_job")
    table = f"{run}/alerts"
    jobs.replay_to_last_window(
        spark, root, f"{run}/control", lambda feed: jobs.start_alerts(feed, table, f"{run}/checkpoint"), max_files_per_trigger
    )
    return store.read_keyed(spark, table, ALERT).select(*ALERT.fieldNames())


def sale_detail_job(
    spark: SparkSession, root: str, as_of: str = inputs.REPORT_DATE, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay the change feed through the sale job; return the sale table."""
    run = new_run_dir(spark, "sale_detail_job")
    out = f"{run}/out"
    with replay_partitions(spark, root, "db_changes"):
        stream = stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True)
        run_to_end(jobs.start_sales(stream, out, f"{run}/checkpoint", as_of))
    return store.read_keyed(spark, f"{out}/sales", SALE).select(*SALE.fieldNames())


def user_table_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the change feed through the user-table job."""
    run = new_run_dir(spark, "user_table_job")
    table = f"{run}/users"
    with replay_partitions(spark, root, "db_changes"):
        run_to_end(jobs.start_user_table(stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True), table, f"{run}/checkpoint"))
    return store.read_keyed(spark, table, USER_TABLE).select(
        "id", "login_name", "user_level", "birthday", "gender", "change_id"
    )

# Reference SQL: the sale table after the sale job; buyer fields from the newest user
# message that had arrived when the later of the order and the line arrived.
SALE_DETAIL_JOB_SQL = (
    "WITH s AS (" + _sales.SALE_INTERVAL_JOIN_SQL.replace(
        "SELECT d.id AS order_detail_id", "SELECT greatest(o.arrival_ts, d.arrival_ts) AS formed, d.id AS order_detail_id"
    ) + "), "
    "m AS (SELECT change_id, u.ordinality AS row_no, arrival_ts, map_from_entries(u.r.after) AS f "
    "FROM db_changes, unnest(rows) WITH ORDINALITY AS u(r, ordinality) "
    "WHERE database = 'shopdb' AND entry_type = 'ROWDATA' AND len(rows) > 0 AND table_name = 'user_info' "
    "AND event_type IN ('INSERT', 'UPDATE') AND len(u.r.after) > 0), "
    "h AS (SELECT s.order_detail_id, m.f, row_number() OVER (PARTITION BY s.order_detail_id "
    "ORDER BY m.change_id DESC, m.row_no DESC) AS rn FROM s JOIN m ON m.f['id'] = s.user_id AND m.arrival_ts <= s.formed) "
    "SELECT s.order_detail_id, s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id, s.sku_name, "
    "s.sku_price, s.dt, nullif(h.f['gender'], '') AS user_gender, h.f['user_level'] AS user_level, "
    "CAST(floor(date_diff('day', CASE WHEN regexp_full_match(h.f['birthday'], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(h.f['birthday'], '%Y-%m-%d') AS DATE) END, DATE '2024-01-15') / 365) AS INTEGER) AS user_age "
    "FROM s LEFT JOIN h ON h.order_detail_id = s.order_detail_id AND h.rn = 1"
)

# Reference SQL: the DAU table after the DAU job (logs more than 24 h late are ignored).
DAU_JOB_SQL = _actives.DAU_UPSERT_SQL.replace(
    "FROM log_feed) AS feed", "FROM log_feed WHERE arrival_ts <= received_at + INTERVAL 24 HOUR) AS feed"
)

# Reference SQL: the alert table after the alert job (events more than 10 s late are ignored).
COUPON_ALERT_JOB_SQL = _alerts.COUPON_ALERTS_SQL.replace(
    "FROM log_feed) AS feed", "FROM log_feed WHERE arrival_ts <= received_at + INTERVAL 10 SECOND) AS feed"
)
