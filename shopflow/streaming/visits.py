"""Group each device's app logs into visits, across micro-batches.

A visit ends when the device is silent for more than half an hour.  Logs are first summed up
per device and half-hour slot, whose logs always share a visit, so even a device that never
rests has few pieces to put in order.  A batch's pieces join the stored visits around them,
and a late log can turn two stored visits into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import utc_date
from shopflow.operators import intake
from shopflow.plans import intake as _intake
from shopflow.schemas import VISIT
from shopflow.sources.tables import stream_table
from shopflow.sources.versions import VersionedTable
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming.runner import replay_partitions, run_to_end, start

SILENCE_MS = 30 * 60 * 1000
MAX_LATENESS = "INTERVAL 24 HOURS"


def visit_pieces(feed: DataFrame) -> DataFrame:
    """Logs per device and half-hour slot, in the form of visits; logs over a day late are left out."""
    parsed = intake.parse_logs(feed.where(F.col("arrival_ts") <= F.col("received_at") + F.expr(MAX_LATENESS)))
    fields = {name: F.expr(f"try_variant_get(doc, '$.{name}', 'string')") for name in ("mid", "uid", "pgid")}
    page = F.when(F.col("topic") == intake.EVENT_TOPIC, fields["pgid"])
    logs = parsed.where(F.col("topic").isNotNull()).select(fields["mid"].alias("mid"), fields["uid"].alias("uid"), page.alias("pgid"), "ts")
    slots = logs.where(F.col("mid").isNotNull()).groupBy("mid", F.floor(F.col("ts") / SILENCE_MS).alias("slot"))
    pieces = slots.agg(F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"), F.count("*").alias("logs"),
                       F.collect_set("uid").alias("uids"), F.collect_set("pgid").alias("pgids"))
    return pieces.withColumn("day", utc_date("start_ms")).select(*VISIT.fieldNames())


def joined_visits(pieces: DataFrame) -> DataFrame:
    """Join pieces of a device that no silence keeps apart."""
    order = Window.partitionBy("mid").orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("start_ms") - reached > SILENCE_MS)
    marked = pieces.withColumn("_begins", begins.cast("int"))
    counted = marked.withColumn("_visit", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = counted.groupBy("mid", "_visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("logs").alias("logs"),
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("uids", "pgids")],
    )
    return visits.withColumn("day", utc_date("start_ms")).select(*VISIT.fieldNames())


def start_visits(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the visit table, stored by the day on which a visit starts.

    Each version notes how far the visits of every day reach, so that a batch reads only days
    whose visits its logs can touch.  Logs are counted, so a repeated batch must be skipped:
    its number is part of the version that it made.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = VersionedTable(batch.sparkSession, table, VISIT, "day")
        if stored.applied(checkpoint, batch_id):
            return
        new = visit_pieces(batch).persist()
        first, first_day, last_day = new.agg(F.min("start_ms"), F.min("day"), F.date_add(F.max("day"), 1)).first()
        if first is None:
            new.unpersist()
            return
        reach = stored.current().notes.get("reach", {})
        near = [day for day, end in reach.items()
                if day <= str(last_day) and (day >= str(first_day) or end >= first - SILENCE_MS)]
        visits = joined_visits(stored.read(near).unionByName(new)).persist()
        try:
            ends = {str(day): end for day, end in visits.groupBy("day").agg(F.max("end_ms")).collect()}
            kept = {day: end for day, end in reach.items() if day not in near}
            stored.replace(visits, near, (checkpoint, batch_id), {"reach": kept | ends})
        finally:
            visits.unpersist()
            new.unpersist()

    return start(feed, checkpoint, apply, trigger)


def visits(spark: SparkSession, table: str) -> DataFrame:
    """The stored visits with their numbers of logs, accounts and pages."""
    return VersionedTable(spark, table, VISIT, "day").read().select(
        "mid", F.timestamp_millis("start_ms").alias("visit_start"), F.timestamp_millis("end_ms").alias("visit_end"), "logs",
        F.size("uids").cast("long").alias("accounts"), F.size("pgids").cast("long").alias("pages"),
    )


def visit_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the log feed through the visit job; return all visits."""
    run = new_run_dir(spark, "visit_job")
    with replay_partitions(spark, root, "log_feed"):
        stream = stream_table(spark, root, "log_feed", max_files_per_trigger, spread=True)
        run_to_end(start_visits(stream, f"{run}/visits", f"{run}/checkpoint"))
    return visits(spark, f"{run}/visits")


def _on_time(sql: str) -> str:
    return sql.replace("FROM log_feed) AS feed", "FROM log_feed WHERE arrival_ts <= received_at + INTERVAL 24 HOUR) AS feed")


# Visits after the whole log feed (DuckDB).
VISIT_SQL = f"""
WITH l AS (SELECT mid, uid, NULL AS pgid, ts FROM ({_on_time(_intake.PARSE_STARTUP_SQL)}) WHERE mid IS NOT NULL
  UNION ALL SELECT mid, uid, pgid, ts FROM ({_on_time(_intake.PARSE_EVENT_SQL)}) WHERE mid IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS begins FROM l),
v AS (SELECT *, sum(begins) OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT mid, make_timestamp(min(ts) * 1000) AS visit_start, make_timestamp(max(ts) * 1000) AS visit_end, count(*) AS logs,
  count(DISTINCT uid) AS accounts, count(DISTINCT pgid) AS pages
FROM v GROUP BY mid, visit
"""
