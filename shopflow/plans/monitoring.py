"""Feed-health queries and the per-day headline table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import money_sum
from shopflow.operators import alerts, monitoring, reports
from shopflow.plans import alerts as _alerts
from shopflow.plans import changes as _changes
from shopflow.plans import inputs
from shopflow.plans import intake as _intake
from shopflow.plans import orders as _orders
from shopflow.plans.orders import flagged_orders
from shopflow.sources.tables import read_table


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late messages per topic and day."""
    messages = monitoring.message_lags(read_table(spark, root, "log_feed"), read_table(spark, root, "db_changes"))
    return monitoring.late_arrivals(messages)


def retried_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs posted twice within ten seconds, per day and device."""
    return monitoring.retried_logs(inputs.logs(spark, root))


def daily_kpis(
    spark: SparkSession, root: str, first_day: str = inputs.FEED_FIRST_DAY, last_day: str = inputs.FEED_LAST_DAY
) -> DataFrame:
    """One row per day: actives, new devices, orders, amount, first orders, alerts.

    Every figure is a small per-day aggregate joined to a generated day spine.
    """
    startups = inputs.startups(spark, root).where(F.col("mid").isNotNull())
    dau = startups.groupBy(F.col("log_date").alias("day")).agg(F.count_distinct("mid").alias("dau"))
    history = inputs.stored_dau(spark, root).select("mid", "log_date").unionByName(startups.select("mid", "log_date"))
    new_mid = (
        history.groupBy("mid").agg(F.min("log_date").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_mid"))
    )
    flagged = flagged_orders(spark, root)
    orders = flagged.groupBy(F.col("create_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_amount").alias("amount"),
        F.count_if(F.col("if_first_order") == "1").alias("first_orders"),
    )
    alert_rows = alerts.minute_alerts(inputs.events(spark, root))
    alert_days = alert_rows.groupBy(F.to_date("alert_day", "yyyyMMdd").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    spine = reports.day_spine(spark, first_day, last_day)
    joined = (
        spine.join(dau, "day", "left")
        .join(new_mid, "day", "left")
        .join(orders, "day", "left")
        .join(alert_days, "day", "left")
    )
    return joined.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("first_orders", F.lit(0)).cast("bigint").alias("first_orders"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
    )


# Reference SQL (DuckDB): retries found by comparing every pair of identical bodies.
RETRIED_LOGS_SQL = """
WITH l AS (
  SELECT log_offset, body, received_at, json_extract_string(j, '$.mid') AS mid
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
  WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.mid') IS NOT NULL
),
r AS (
  SELECT l.*, EXISTS (
    SELECT 1 FROM l AS e
    WHERE e.body = l.body
      AND (e.received_at < l.received_at OR (e.received_at = l.received_at AND e.log_offset < l.log_offset))
      AND l.received_at - e.received_at <= INTERVAL 10 SECOND
  ) AS retry
  FROM l
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, mid,
       count(*) FILTER (WHERE retry) AS retries, count(*) AS rows
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE retry) > 0
"""

# Reference SQL: late messages per topic and day.
LATE_ARRIVALS_SQL = """
WITH m AS (
  SELECT 'log' AS topic, received_at AS own, arrival_ts FROM log_feed
  UNION ALL SELECT 'change', executed_at, arrival_ts FROM db_changes
),
d AS (SELECT topic, CAST(own AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(arrival_ts) - epoch_us(own) AS lag_us FROM m)
SELECT topic, day, count(*) AS messages,
       count(*) FILTER (WHERE lag_us > 10000000) AS late_10s,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late_24h,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_s
FROM d GROUP BY topic, day
"""

# Reference SQL: one row of headline figures per day of the feed.
DAILY_KPIS_SQL = (
    "WITH s AS (" + _intake.PARSE_STARTUP_SQL + "), "
    "days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS t(d)), "
    "dau AS (SELECT log_date AS day, count(DISTINCT mid) AS dau FROM s WHERE mid IS NOT NULL GROUP BY 1), "
    "h AS (SELECT mid, log_date FROM dau_stored UNION ALL SELECT mid, log_date FROM s WHERE mid IS NOT NULL), "
    "nm AS (SELECT d AS day, count(*) AS new_mid FROM (SELECT mid, min(log_date) AS d FROM h GROUP BY mid) GROUP BY d), "
    "lk AS (" + _orders.USER_STATE_LOOKUP_SQL + "), p AS (" + _changes.PARSE_ORDER_SQL + "), "
    "o AS (SELECT p.create_date AS day, count(*) AS orders, "
    "CAST(sum(CAST(p.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount, "
    "count(*) FILTER (WHERE lk.if_first_order = '1') AS first_orders FROM p JOIN lk ON lk.id = p.id GROUP BY 1), "
    "a AS (SELECT CAST(strptime(alert_day, '%Y%m%d') AS DATE) AS day, count(*) AS alerts "
    "FROM (" + _alerts.COUPON_ALERTS_SQL + ") GROUP BY 1) "
    "SELECT days.day, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, coalesce(orders, 0) AS orders, "
    "coalesce(amount, 0.0) AS amount, coalesce(first_orders, 0) AS first_orders, coalesce(alerts, 0) AS alerts "
    "FROM days LEFT JOIN dau USING (day) LEFT JOIN nm USING (day) LEFT JOIN o USING (day) LEFT JOIN a USING (day)"
)


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after their window alert rows were written, against the target of 5 seconds."""
    return monitoring.alert_latency(read_table(spark, root, "alert_writes"))


ALERT_LATENCY_SQL = """
SELECT alert_id, mid, make_timestamp((ts + 1) * 1000) AS window_end, written_at,
  (epoch_us(written_at) - (ts + 1) * 1000) / 1000000.0 AS latency_s, epoch_us(written_at) - (ts + 1) * 1000 <= 5000000 AS on_time
FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, written_at, write_id) AS n FROM alert_writes) WHERE n = 1
"""
