"""Queries over coupon-abuse alerts and the day-partitioned alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import alerts as ops
from shopflow.plans import inputs
from shopflow.schemas import ALERT
from shopflow.sources import store
from shopflow.sources.workspace import checkpoint_root, new_run_dir


def coupon_alert_windows(spark: SparkSession, root: str) -> DataFrame:
    """Alerting sliding windows over all parsed events; their starts are stored, so the feed is read twice in all."""
    checkpoint_root(spark)
    events = inputs.events(spark, root)
    return ops.with_timelines(ops.alerting_starts(events).checkpoint(), events)


def coupon_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per device and minute; the chosen windows are stored, so the feed is read twice in all."""
    checkpoint_root(spark)
    events = inputs.events(spark, root)
    return ops.with_events(ops.last_windows(events).checkpoint(), events)


def merge_alerts(spark: SparkSession, path: str, windows: DataFrame) -> None:
    """Keyed merge on alert_id into the table partitioned by alert_day; the larger ts wins."""
    rows = ops.with_alert_keys(windows).select(*ops.ALERT_COLUMNS)
    store.merge_into(spark, path, rows, ALERT, ["alert_id"], ["alert_day"], [-F.col("ts")])


def read_alerts(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Alerts of one yyyyMMdd day (a pruned partition read), or of all days."""
    table = store.read_keyed(spark, path, ALERT)
    if day is not None:
        table = table.where(F.col("alert_day") == day)
    return table.select(*ops.ALERT_COLUMNS)


def alert_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The alert table after writing every alerting window in two batches and replaying one.

    The windows are checkpointed once so both batches and the replay read the same rows.
    """
    path = new_run_dir(spark, "alert_upsert") + "/alerts"
    windows = coupon_alert_windows(spark, root).checkpoint(eager=True)
    half = F.pmod(F.xxhash64("mid", "window_start"), F.lit(2)) == 0
    first, second = windows.where(half), windows.where(~half)
    merge_alerts(spark, path, first)
    merge_alerts(spark, path, second)
    merge_alerts(spark, path, first)
    return read_alerts(spark, path)


def alert_history(spark: SparkSession, root: str, day: str | None = "20240115") -> DataFrame:
    """Alerts of one day read back from the alert table."""
    path = new_run_dir(spark, "alert_history") + "/alerts"
    merge_alerts(spark, path, coupon_alert_windows(spark, root))
    return read_alerts(spark, path, day)


def alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, devices and accounts per alert day."""
    return ops.alert_daily_summary(ops.minute_alerts(inputs.events(spark, root)))


def coupon_abuse_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts named in alerts, with their alert and device counts."""
    return ops.coupon_abuse_accounts(ops.minute_alerts(inputs.events(spark, root)))


# Reference SQL (DuckDB): alerting windows by brute force; every event is placed in
# each of its 60 windows and the windows are evaluated directly.
COUPON_ALERT_WINDOWS_SQL = """
WITH e AS (
  SELECT json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.evid') AS evid, json_extract_string(j, '$.itemid') AS itemid,
         epoch_ms(received_at) AS ts
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
    AND json_extract_string(j, '$.type') <> 'startup'
    AND json_extract_string(j, '$.mid') IS NOT NULL
),
w AS (
  SELECT e.*, (e.ts // 5000) * 5000 - k * 5000 AS ws FROM e, range(60) AS t(k)
)
SELECT mid,
       make_timestamptz(ws * 1000) AS window_start,
       make_timestamptz((ws + 300000) * 1000) AS window_end,
       list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
       coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
       coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
       ws + 300000 - 1 AS ts
FROM w
GROUP BY mid, ws
HAVING count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3
   AND count(*) FILTER (WHERE evid = 'clickItem') = 0
"""

# Reference SQL: one alert per device and minute, the window with the largest ts.
COUPON_ALERTS_SQL = (
    "WITH w AS (" + COUPON_ALERT_WINDOWS_SQL + ") "
    "SELECT mid || '_' || CAST(ts // 60000 AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts, "
    "strftime(make_timestamptz(ts * 1000) AT TIME ZONE 'UTC', '%Y%m%d') AS alert_day "
    "FROM (SELECT *, row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) AS rn FROM w) WHERE rn = 1"
)

# Reference SQL: alerts, devices and accounts per alert day.
ALERT_DAILY_SUMMARY_SQL = (
    "WITH a AS (" + COUPON_ALERTS_SQL + ") "
    "SELECT alert_day, count(DISTINCT alert_id) AS alerts, count(DISTINCT mid) AS devices, "
    "count(DISTINCT u) AS accounts FROM a, unnest(uids) AS t(u) GROUP BY alert_day"
)

# Reference SQL: the alert table after all writes equals the alerts.
ALERT_UPSERT_SQL = COUPON_ALERTS_SQL

# Reference SQL: the alerts of 2024-01-15.
ALERT_HISTORY_SQL = "SELECT * FROM (" + COUPON_ALERTS_SQL + ") WHERE alert_day = '20240115'"

# Reference SQL: accounts named in alerts.
COUPON_ABUSE_ACCOUNTS_SQL = (
    "WITH a AS (" + COUPON_ALERTS_SQL + ") "
    "SELECT u AS uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(ts) AS first_ts, max(ts) AS last_ts "
    "FROM a, unnest(uids) AS t(u) GROUP BY u"
)
