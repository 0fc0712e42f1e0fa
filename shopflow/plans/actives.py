"""Queries over startups and events: daily actives, deduplication, device summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import actives
from shopflow.plans import inputs, intake
from shopflow.schemas import DAU, DAU_COLUMNS
from shopflow.sources import store
from shopflow.sources.workspace import new_run_dir


def first_startup(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first startup of each UTC day."""
    return actives.first_startup(inputs.startups(spark, root))


def unseen_devices(spark: SparkSession, root: str) -> DataFrame:
    """Startups of devices not yet stored for that day."""
    return actives.unseen_devices(inputs.startups(spark, root), inputs.stored_dau(spark, root)).select(
        "log_offset", "mid", "log_date", "ts"
    )


def dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day, startups before and after dropping stored devices."""
    return actives.dedup_counts(inputs.startups(spark, root), inputs.stored_dau(spark, root))


def merge_dau(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Keyed merge into the DAU table: per (mid, log_date) the smaller ts wins, stored on ties."""
    store.merge_into(spark, path, rows, DAU, ["mid", "log_date"], ["log_date"], [F.col("ts")])


def seed_table(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Start a DAU table from stored rows (repeated copies of a key collapse to one)."""
    merge_dau(spark, path, rows)


def dau_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The DAU table after merging all first startups into the stored table."""
    path = new_run_dir(spark, "dau_upsert") + "/dau"
    seed_table(spark, path, inputs.stored_dau(spark, root))
    merge_dau(spark, path, actives.first_startup(inputs.startups(spark, root)))
    return store.read_keyed(spark, path, DAU).select(*DAU_COLUMNS)


def dau_history(spark: SparkSession, root: str) -> DataFrame:
    """(mid, log_date) keys of the stored table plus the feed's first startups.

    Equal to the keys of :func:`dau_upsert`'s table, without writing it.
    """
    feed_keys = inputs.startups(spark, root).where(F.col("mid").isNotNull()).select("mid", "log_date")
    return inputs.stored_dau(spark, root).select("mid", "log_date").unionByName(feed_keys)


def dau_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the DAU table for every day in the feed, replacing those days' stored rows."""
    path = new_run_dir(spark, "dau_backfill") + "/dau"
    seed_table(spark, path, inputs.stored_dau(spark, root))
    rebuilt = actives.first_startup(inputs.startups(spark, root))
    store.replace_partitions(rebuilt.select(*DAU_COLUMNS), path, ["log_date"])
    return store.read_keyed(spark, path, DAU).select(*DAU_COLUMNS)


def segment_actives(spark: SparkSession, root: str) -> DataFrame:
    """Daily actives by area, os, channel and version."""
    return actives.segment_actives(actives.first_startup(inputs.startups(spark, root)))


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day coupon accounts and items, events and clicks."""
    return actives.device_daily_activity(inputs.events(spark, root))


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by three or more accounts in a day."""
    return actives.shared_devices(inputs.startups(spark, root), inputs.events(spark, root))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per day and area."""
    return actives.approx_daily_devices(inputs.startups(spark, root), inputs.events(spark, root))


def approx_span_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices and accounts per os over the whole feed."""
    return actives.approx_span_devices(inputs.startups(spark, root), inputs.events(spark, root))



def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Next-day and next-week return of each day's active devices (stored days included)."""
    first = actives.first_startup(inputs.startups(spark, root))
    return actives.device_retention(actives.merged_dau(inputs.stored_dau(spark, root), first))

# Reference SQL (DuckDB): each device's first startup of each UTC day.
FIRST_STARTUP_SQL = """
WITH s AS (
  SELECT log_offset,
         json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.vs') AS vs,
         epoch_ms(received_at) AS ts,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date,
         strftime(received_at AT TIME ZONE 'UTC', '%H') AS log_hour
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
    AND json_extract_string(j, '$.type') = 'startup'
)
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY mid, log_date
    ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST,
             ch NULLS FIRST, type NULLS FIRST, vs NULLS FIRST, log_offset) AS rn
  FROM s WHERE mid IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL: per device and day coupon accounts and items, events and clicks.
DEVICE_DAILY_ACTIVITY_SQL = """
WITH e AS (
  SELECT json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.evid') AS evid, json_extract_string(j, '$.itemid') AS itemid,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
    AND json_extract_string(j, '$.type') <> 'startup'
)
SELECT mid, log_date,
       coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
       coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
       count(*) AS n_events,
       coalesce(bool_or(evid = 'clickItem'), false) AS clicked
FROM e WHERE mid IS NOT NULL
GROUP BY mid, log_date
"""

# Reference SQL: the DAU table after merging first startups into the stored rows.
DAU_UPSERT_SQL = (
    "WITH f AS (" + FIRST_STARTUP_SQL + "), c AS ("
    "SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts, 0 AS o FROM dau_stored "
    "UNION ALL SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts, 1 FROM f) "
    "SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM ("
    "SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, o) AS rn FROM c) WHERE rn = 1"
)

# Reference SQL: startups per day before and after dropping stored devices.
DEDUP_COUNTS_SQL = (
    "WITH s AS (" + intake.PARSE_STARTUP_SQL + "), st AS (SELECT DISTINCT mid, log_date FROM dau_stored) "
    "SELECT s.log_date, count(*) AS before, count(*) FILTER (WHERE st.mid IS NULL) AS after, "
    "count(DISTINCT s.mid) FILTER (WHERE st.mid IS NULL) AS new_devices "
    "FROM s LEFT JOIN st ON s.mid = st.mid AND s.log_date = st.log_date WHERE s.mid IS NOT NULL GROUP BY s.log_date"
)

# Reference SQL: daily actives per segment.
SEGMENT_ACTIVES_SQL = (
    "WITH f AS (" + FIRST_STARTUP_SQL + ") "
    "SELECT log_date, area, os, ch, vs, count(*) AS devices FROM f GROUP BY ALL"
)

# Reference SQL: devices with three or more accounts in a day.
SHARED_DEVICES_SQL = (
    "WITH s AS (" + intake.PARSE_STARTUP_SQL + "), e AS (" + intake.PARSE_EVENT_SQL + "), "
    "l AS (SELECT log_date, mid, uid, false AS c FROM s "
    "UNION ALL SELECT log_date, mid, uid, coalesce(evid = 'coupon', false) FROM e) "
    "SELECT log_date, mid, count(DISTINCT uid) AS accounts, count(DISTINCT uid) FILTER (WHERE c) AS coupon_accounts "
    "FROM l WHERE mid IS NOT NULL AND uid IS NOT NULL GROUP BY ALL HAVING count(DISTINCT uid) >= 3"
)

# Reference SQL: startups whose device is not stored for that day.
UNSEEN_DEVICES_SQL = (
    "WITH s AS (" + intake.PARSE_STARTUP_SQL + ") "
    "SELECT log_offset, mid, log_date, ts FROM s WHERE mid IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM dau_stored AS d WHERE d.mid = s.mid AND d.log_date = s.log_date)"
)

# Reference SQL: the DAU table rebuilt for the days in the feed.
DAU_BACKFILL_SQL = (
    "WITH f AS (" + FIRST_STARTUP_SQL + ") "
    "SELECT * FROM f UNION ALL "
    "SELECT DISTINCT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM dau_stored "
    "WHERE log_date NOT IN (SELECT log_date FROM f)"
)

# Reference SQL: next-day and next-week return of each day's active devices.
DEVICE_RETENTION_SQL = (
    "WITH k AS (SELECT DISTINCT mid, log_date AS day FROM (" + DAU_UPSERT_SQL + ")), "
    "r AS (SELECT a.day, count(*) AS devices, "
    "CASE WHEN a.day + 1 <= (SELECT max(day) FROM k) THEN count(b.mid) END AS returned_1d, "
    "CASE WHEN a.day + 7 <= (SELECT max(day) FROM k) THEN count(c.mid) END AS returned_7d FROM k AS a "
    "LEFT JOIN k AS b ON b.mid = a.mid AND b.day = a.day + 1 "
    "LEFT JOIN k AS c ON c.mid = a.mid AND c.day = a.day + 7 GROUP BY a.day) "
    "SELECT *, returned_1d / devices AS rate_1d, returned_7d / devices AS rate_7d FROM r"
)
