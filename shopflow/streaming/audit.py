"""Account for every message of both feeds, so that nothing is lost unnoticed.

A log's outcome is known when it arrives: the job stores counts, and the logs that nothing
uses with their text.  What becomes of a change message can still turn, as an order or an
earlier copy may arrive later.  So these are stored as they come, and judged on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import audit
from shopflow.plans.changes import PARSE_ORDER_SQL
from shopflow.sources.tables import stream_table
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming.runner import replay_partitions, run_to_end, start, write_batch

KEY = ["topic", "day", "outcome"]
_KEY = "topic string, day date, outcome string"
COUNTS = f"{_KEY}, messages long, batch long"
UNUSED = f"{_KEY}, value string, arrival_ts timestamp, batch long"
LEDGER = ("topic string, day date, id string, order_id string, arrival_ts timestamp, change_id long, row_no int, "
          "reason string, value string, entry long, batch long")


def start_log_audit(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count logs by outcome, and keep those that nothing uses."""

    def store(batch: DataFrame, batch_id: int) -> None:
        judged = audit.judged_logs(batch).persist()
        try:
            write_batch(judged.where(F.col("outcome") != audit.USED), f"{out}/unused_logs", batch_id)
            write_batch(judged.groupBy(*KEY).agg(F.count("*").alias("messages")), f"{out}/log_counts", batch_id)
        finally:
            judged.unpersist()

    return start(feed, checkpoint, store, trigger)


def start_change_audit(changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every change message with what decides its outcome."""
    return start(changes, checkpoint, lambda batch, n: write_batch(audit.change_ledger(batch), f"{out}/changes", n), trigger)


def _changes(spark: SparkSession, out: str) -> DataFrame:
    return audit.judged_changes(spark.read.schema(LEDGER).parquet(f"{out}/changes"))


def unused_messages(spark: SparkSession, out: str) -> DataFrame:
    """Every message that nothing uses, with its outcome and text."""
    logs = spark.read.schema(UNUSED).parquet(f"{out}/unused_logs").drop("batch")
    return logs.unionByName(_changes(spark, out).where(F.col("outcome") != audit.USED))


def message_counts(spark: SparkSession, out: str) -> DataFrame:
    """Messages by topic, day and outcome; together they are all messages that have arrived."""
    logs = spark.read.schema(COUNTS).parquet(f"{out}/log_counts").select(*KEY, "messages")
    changes = _changes(spark, out).groupBy(*KEY).agg(F.count("*").alias("messages"))
    return logs.unionByName(changes).groupBy(*KEY).agg(F.sum("messages").alias("messages"))


def message_audit_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay both feeds through the audit; return the messages by topic, day and outcome."""
    run = new_run_dir(spark, "message_audit_job")
    for table, begin in (("log_feed", start_log_audit), ("db_changes", start_change_audit)):
        with replay_partitions(spark, root, table):
            stream = stream_table(spark, root, table, max_files_per_trigger, spread=True)
            run_to_end(begin(stream, f"{run}/out", f"{run}/checkpoint-{table}"))
    return message_counts(spark, f"{run}/out")


# Messages by topic, day and outcome after both feeds (DuckDB).
MESSAGE_AUDIT_SQL = f"""
WITH l AS (SELECT *, coalesce(json_type(j), '') = 'OBJECT' AS is_object, coalesce(json_type(j, '$.type'), '') = 'VARCHAR' AS typed,
    json_extract_string(j, '$.type') = 'startup' AS startup
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM log_feed)),
logs AS (SELECT CASE WHEN NOT (is_object AND typed) THEN 'reject' WHEN startup THEN 'startup' ELSE 'event' END AS topic,
    CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN NOT is_object THEN 'bad_json' WHEN NOT typed THEN 'no_type' WHEN json_extract_string(j, '$.mid') IS NULL THEN 'no_device'
      WHEN arrival_ts > received_at + CASE WHEN startup THEN INTERVAL 24 HOUR ELSE INTERVAL 10 SECOND END THEN 'late' ELSE 'used' END AS outcome
  FROM l),
m AS (SELECT change_id, u.ordinality AS row_no, table_name AS topic, CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS day, arrival_ts,
    map_from_entries(u.r.after) AS f
  FROM db_changes, unnest(rows) WITH ORDINALITY AS u(r, ordinality)
  WHERE database = 'shopdb' AND entry_type = 'ROWDATA' AND len(u.r.after) > 0 AND (table_name IN ('order_info', 'order_detail', 'user_info')
    AND event_type = 'INSERT' OR table_name = 'user_info' AND event_type = 'UPDATE')),
v AS (SELECT *, CASE WHEN topic <> 'order_info' THEN NULL
    WHEN NOT coalesce(regexp_full_match(trim(f['total_amount'], E' \\t\\n\\r'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 'bad_amount'
    WHEN NOT coalesce(regexp_full_match(f['create_time'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND try_strptime(f['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_create_time' END AS reason FROM m),
c AS (SELECT *, row_number() OVER (PARTITION BY topic, f['id'], reason IS NULL ORDER BY arrival_ts, change_id, row_no) AS n FROM v),
o AS ({PARSE_ORDER_SQL}),
changes AS (SELECT c.topic, c.day, CASE WHEN c.reason IS NOT NULL THEN c.reason WHEN c.topic = 'user_info' THEN 'used' WHEN n > 1 THEN 'repeat'
    WHEN c.topic = 'order_info' THEN 'used' WHEN o.id IS NULL THEN 'no_order'
    WHEN c.arrival_ts BETWEEN o.arrival_ts - INTERVAL 1 HOUR AND o.arrival_ts + INTERVAL 1 HOUR THEN 'used' ELSE 'outside_window' END AS outcome
  FROM c LEFT JOIN o ON c.topic = 'order_detail' AND o.id = c.f['order_id'])
SELECT topic, day, outcome, count(*) AS messages FROM (SELECT * FROM logs UNION ALL SELECT * FROM changes) GROUP BY ALL
"""
