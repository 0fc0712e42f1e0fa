"""Queries over the app-log feed: stamping, routing, rejects, typed records, archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import intake
from shopflow.plans import inputs
from shopflow.sources.workspace import new_run_dir


def log_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each JSON-object log with ts set to its server receive time."""
    return intake.log_stamp(inputs.logs(spark, root))


def log_route(spark: SparkSession, root: str) -> DataFrame:
    """Topic ('startup' or 'event') of each routable log."""
    return intake.log_route(inputs.logs(spark, root))


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Logs that cannot be routed, with the reason."""
    return intake.log_rejects(inputs.logs(spark, root))


def parse_startup(spark: SparkSession, root: str) -> DataFrame:
    """Typed startup records."""
    return inputs.startups(spark, root).drop("received_at", "arrival_ts")


def parse_event(spark: SparkSession, root: str) -> DataFrame:
    """Typed event records."""
    return inputs.events(spark, root).drop("received_at", "arrival_ts")


def write_archive(lines: DataFrame, path: str) -> None:
    """Append stamped logs as JSON lines, one folder per UTC date."""
    lines.select("value", "log_date").write.mode("append").partitionBy("log_date").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Replay an archive: one row per archived line with its date folder."""
    return spark.read.schema("value string, log_date date").text(path)


def log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stamped log by date, then count the lines read back per date."""
    path = new_run_dir(spark, "log_archive") + "/archive"
    write_archive(intake.archive_lines(inputs.logs(spark, root)), path)
    return read_archive(spark, path).groupBy("log_date").agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB, tables as views by name): the topic of each routable log.
LOG_ROUTE_SQL = """
SELECT log_offset,
       CASE WHEN json_extract_string(j, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
"""

# Reference SQL: logs that cannot be routed, with the reason.
LOG_REJECTS_SQL = """
SELECT log_offset,
       CASE WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'bad_json' ELSE 'no_type' END AS reason,
       body, received_at
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
WHERE coalesce(json_type(j), '') <> 'OBJECT'
   OR coalesce(json_type(j, '$.type'), 'NULL') <> 'VARCHAR'
"""

# Reference SQL: typed startup records.
PARSE_STARTUP_SQL = """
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
"""

# Reference SQL: typed event records.
PARSE_EVENT_SQL = """
SELECT log_offset,
       json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
       json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
       json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.evid') AS evid, json_extract_string(j, '$.pgid') AS pgid,
       json_extract_string(j, '$.npgid') AS npgid, json_extract_string(j, '$.itemid') AS itemid,
       epoch_ms(received_at) AS ts,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date,
       strftime(received_at AT TIME ZONE 'UTC', '%H') AS log_hour
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
  AND json_extract_string(j, '$.type') <> 'startup'
"""

# Reference SQL: archived lines per UTC receive date.
LOG_ARCHIVE_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS lines
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed) AS feed
WHERE json_type(j) = 'OBJECT'
GROUP BY 1
"""
