"""Dashboard queries: day totals, hourly series, headline figures, report tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import money_sum
from shopflow.operators import actives, reports
from shopflow.plans import actives as _actives
from shopflow.plans import changes as _changes
from shopflow.plans import intake as _intake
from shopflow.plans import inputs
from shopflow.schemas import HOURLY_REPORT
from shopflow.sources import store
from shopflow.sources.workspace import new_run_dir

DAY = inputs.REPORT_DATE


def _first_startups(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """First startups of whole days in the range (the scan skips other days)."""
    return actives.first_startup(inputs.startups(spark, root, first_day, last_day))


def _yesterday(day: str) -> str:
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def dau_total(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Active devices on the report date."""
    return reports.dau_total(_first_startups(spark, root, day, day), day)


def dau_hourly(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Active devices by hour of first startup on the report date."""
    return reports.dau_hourly(_first_startups(spark, root, day, day), day)


def dau_hourly_filled(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """The same with all 24 hours present."""
    hourly = reports.dau_hourly(_first_startups(spark, root, day, day), day)
    return reports.fill_hours(spark, hourly, "log_hour", "devices", 0)


def hourly_vs_yesterday_dau(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Hourly active devices on the report date and the day before."""
    first = _first_startups(spark, root, _yesterday(day), day)
    return reports.hourly_vs_yesterday_dau(spark, first, day)


def new_devices(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Devices first seen ever on the report date (stored history included)."""
    feed = inputs.startups(spark, root, None, day).where(F.col("mid").isNotNull()).select("mid", "log_date")
    history = inputs.stored_dau(spark, root).select("mid", "log_date").unionByName(feed)
    return reports.new_devices(history, day)


def order_amount_total(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Amount of orders created on the report date."""
    return reports.order_amount_total(inputs.orders(spark, root), day)


def order_amount_hourly(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Amount by creation hour on the report date."""
    return reports.order_amount_hourly(inputs.orders(spark, root), day)


def hourly_vs_yesterday_orders(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Hourly amount on the report date and the day before."""
    return reports.hourly_vs_yesterday_orders(spark, inputs.orders(spark, root), day)


def realtime_total(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Headline figures: active devices, new devices, order amount."""
    return reports.realtime_total(
        dau_total(spark, root, day), new_devices(spark, root, day), order_amount_total(spark, root, day)
    )


def hour_map_report(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    """Hour-to-value maps of both metrics for the report date and the day before."""
    first = _first_startups(spark, root, _yesterday(day), day)
    return reports.hour_map_report(first, inputs.orders(spark, root), day)


def hourly_report_rows(
    spark: SparkSession, root: str, first_day: str = inputs.FEED_FIRST_DAY, last_day: str = inputs.FEED_LAST_DAY
) -> DataFrame:
    """(metric, day, hour, value, yesterday_value) for both metrics and every day of the range.

    Active devices count the merged DAU table (stored days included); amounts sum
    parsed orders.  Each metric is aggregated once per (date, hour) and joined to a
    generated day-hour spine twice, for the day and for the day before.
    """
    first = actives.first_startup(inputs.startups(spark, root))
    merged = actives.merged_dau(inputs.stored_dau(spark, root), first)
    dau = merged.groupBy(F.col("log_date").alias("d"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("v")
    )
    amount = inputs.orders(spark, root).groupBy(
        F.col("create_date").alias("d"), F.col("create_hour").alias("hour")
    ).agg(money_sum("total_amount").alias("v"))
    spine = reports.day_hour_spine(spark, first_day, last_day)
    parts = []
    for metric, hourly in (("dau", dau), ("order_amount", amount)):
        today = hourly.withColumnRenamed("d", "day").withColumnRenamed("v", "value")
        before = hourly.select(F.date_add("d", 1).alias("day"), "hour", F.col("v").alias("yesterday_value"))
        parts.append(
            spine.join(today, ["day", "hour"], "left")
            .join(before, ["day", "hour"], "left")
            .select(
                F.lit(metric).alias("metric"), "day", "hour",
                F.coalesce("value", F.lit(0.0)).alias("value"),
                F.coalesce("yesterday_value", F.lit(0.0)).alias("yesterday_value"),
            )
        )
    return parts[0].unionByName(parts[1])


def hourly_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Precomputed hourly reports for every day of the feed, stored partitioned by day."""
    path = new_run_dir(spark, "hourly_report") + "/report"
    store.replace_partitions(hourly_report_rows(spark, root), path, ["day"])
    return store.read_keyed(spark, path, HOURLY_REPORT).select(*HOURLY_REPORT.fieldNames())


def hourly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Active devices and order amount expected per hour from the days before, beside the real values."""
    return reports.hourly_forecast(hourly_report_rows(spark, root))


# Reference SQL (DuckDB): order amount created on 2024-01-15, summed exactly.
ORDER_AMOUNT_TOTAL_SQL = (
    "WITH p AS (" + _changes.PARSE_ORDER_SQL + ") "
    "SELECT coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS amount "
    "FROM p WHERE create_date = DATE '2024-01-15'"
)

# Reference SQL: active devices by first-startup hour on 2024-01-15 against the day before.
HOURLY_VS_YESTERDAY_DAU_SQL = (
    "WITH f AS (" + _actives.FIRST_STARTUP_SQL + "), h AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour "
    "FROM range(24) AS t(i)) "
    "SELECT h.hour, count(*) FILTER (WHERE f.log_date = DATE '2024-01-15') AS today, "
    "count(*) FILTER (WHERE f.log_date = DATE '2024-01-14') AS yesterday "
    "FROM h LEFT JOIN f ON f.log_hour = h.hour GROUP BY h.hour"
)

# Reference SQL: devices first seen on 2024-01-15 over stored and new rows.
NEW_DEVICES_SQL = (
    "WITH s AS (" + _intake.PARSE_STARTUP_SQL + "), "
    "h AS (SELECT mid, log_date FROM dau_stored UNION ALL SELECT mid, log_date FROM s WHERE mid IS NOT NULL) "
    "SELECT count(*) AS new_mid FROM (SELECT mid, min(log_date) AS d FROM h GROUP BY mid) WHERE d = DATE '2024-01-15'"
)

# Reference SQL: order amount by creation hour on 2024-01-15.
ORDER_AMOUNT_HOURLY_SQL = (
    "WITH p AS (" + _changes.PARSE_ORDER_SQL + ") "
    "SELECT create_hour, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount "
    "FROM p WHERE create_date = DATE '2024-01-15' GROUP BY create_hour"
)

# Reference SQL: hourly order amount on 2024-01-15 against the day before.
HOURLY_VS_YESTERDAY_ORDERS_SQL = (
    "WITH p AS (" + _changes.PARSE_ORDER_SQL + "), h AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour "
    "FROM range(24) AS t(i)) "
    "SELECT h.hour, coalesce(CAST(sum(CAST(p.total_amount AS DECIMAL(18, 2))) FILTER (WHERE p.create_date = DATE '2024-01-15') AS DOUBLE), 0.0) AS today, "
    "coalesce(CAST(sum(CAST(p.total_amount AS DECIMAL(18, 2))) FILTER (WHERE p.create_date = DATE '2024-01-14') AS DOUBLE), 0.0) AS yesterday "
    "FROM h LEFT JOIN p ON p.create_hour = h.hour GROUP BY h.hour"
)

# Reference SQL: active devices on 2024-01-15.
DAU_TOTAL_SQL = (
    "WITH f AS (" + _actives.FIRST_STARTUP_SQL + ") SELECT count(*) AS dau FROM f WHERE log_date = DATE '2024-01-15'"
)

# Reference SQL: all 24 hours of active devices on 2024-01-15.
DAU_HOURLY_FILLED_SQL = (
    "WITH f AS (" + _actives.FIRST_STARTUP_SQL + "), h AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS log_hour "
    "FROM range(24) AS t(i)) SELECT h.log_hour, count(f.mid) AS devices FROM h "
    "LEFT JOIN f ON f.log_hour = h.log_hour AND f.log_date = DATE '2024-01-15' GROUP BY h.log_hour"
)

# Reference SQL: the precomputed hourly report rows of both metrics.
HOURLY_REPORT_TABLE_SQL = (
    "WITH m AS (" + _actives.DAU_UPSERT_SQL + "), p AS (" + _changes.PARSE_ORDER_SQL + "), "
    "g AS (SELECT CAST(d AS DATE) AS day, lpad(CAST(i AS VARCHAR), 2, '0') AS hour "
    "FROM range(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS t(d), range(24) AS s(i)), "
    "v AS (SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value FROM m GROUP BY ALL "
    "UNION ALL SELECT 'order_amount', create_date, create_hour, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) "
    "FROM p GROUP BY ALL), "
    "k AS (SELECT * FROM (VALUES ('dau'), ('order_amount')) AS t(metric)) "
    "SELECT k.metric, g.day, g.hour, coalesce(a.value, 0.0) AS value, coalesce(b.value, 0.0) AS yesterday_value "
    "FROM k, g LEFT JOIN v AS a ON a.metric = k.metric AND a.day = g.day AND a.hour = g.hour "
    "LEFT JOIN v AS b ON b.metric = k.metric AND b.day = g.day - INTERVAL 1 DAY AND b.hour = g.hour"
)

# Reference SQL: the three headline figures of 2024-01-15.
REALTIME_TOTAL_SQL = (
    "SELECT 1 AS pos, 'dau' AS id, 'daily active devices' AS name, CAST(dau AS DOUBLE) AS value FROM (" + DAU_TOTAL_SQL + ") "
    "UNION ALL SELECT 2, 'new_mid', 'new devices', CAST(new_mid AS DOUBLE) FROM (" + NEW_DEVICES_SQL + ") "
    "UNION ALL SELECT 3, 'order_amount', 'order amount', amount FROM (" + ORDER_AMOUNT_TOTAL_SQL + ")"
)

# Reference SQL: active devices by first-startup hour on 2024-01-15.
DAU_HOURLY_SQL = (
    "WITH f AS (" + _actives.FIRST_STARTUP_SQL + ") "
    "SELECT log_hour, count(*) AS devices FROM f WHERE log_date = DATE '2024-01-15' GROUP BY log_hour"
)

# Reference SQL: the median of the same hour on the 14 days before, from the eighth day on.
HOURLY_FORECAST_SQL = (
    "SELECT metric, day, hour, forecast, value FROM (SELECT *, "
    "median(value) OVER w AS forecast, count(*) OVER w AS n FROM (" + HOURLY_REPORT_TABLE_SQL + ") "
    "WINDOW w AS (PARTITION BY metric, hour ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) WHERE n >= 7"
)
