"""Feed health: how late messages arrive, and which app logs were posted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import utc_date

US = 1_000_000


def message_lags(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """(topic, own time, arrival) of every log and change entry."""
    return logs.select(
        F.lit("log").alias("topic"), F.col("received_at").alias("own_ts"), "arrival_ts"
    ).unionByName(changes.select(F.lit("change").alias("topic"), F.col("executed_at").alias("own_ts"), "arrival_ts"))


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of own time: messages, late counts at 10 s / 1 h / 24 h, max lag."""
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("own_ts")
    own_ms = F.floor(F.unix_micros("own_ts") / 1000)
    timed = messages.select("topic", utc_date(own_ms).alias("day"), lag_us.alias("lag_us"))
    return timed.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_us") > 10 * US).alias("late_10s"),
        F.count_if(F.col("lag_us") > 3600 * US).alias("late_1h"),
        F.count_if(F.col("lag_us") > 86400 * US).alias("late_24h"),
        F.floor(F.max("lag_us") / US).cast("bigint").alias("max_lag_s"),
    )


def retried_logs(parsed: DataFrame, within_s: int = 10) -> DataFrame:
    """Per UTC day and device: logs whose identical body was received at most ``within_s`` earlier.

    Only the nearest earlier copy matters.  Rows are grouped by (body, time bucket
    of ``within_s``): the nearest earlier copy is either the previous row of the
    same bucket or the last copy of the bucket before, which one aggregate per
    (body, bucket) supplies.  A body posted very often is thus split over many
    buckets instead of being sorted in one task.  Nearly every body has a bucket of its
    own, so the buckets are merged in order and never sent whole to every task.
    """
    width = within_s * US
    rows = parsed.where(F.col("is_object")).select(
        "log_offset", "body", "received_at", F.expr("try_variant_get(doc, '$.mid', 'string')").alias("mid"),
        F.floor(F.unix_micros("received_at") / width).alias("bucket"),
    ).where(F.col("mid").isNotNull())
    in_bucket = Window.partitionBy("body", "bucket").orderBy("received_at", "log_offset")
    previous_last = rows.groupBy("body", "bucket").agg(F.max("received_at").alias("prev_bucket_last")).select(
        "body", (F.col("bucket") + 1).alias("bucket"), "prev_bucket_last"
    )
    marked = (
        rows.withColumn("prev_same_bucket", F.lag("received_at").over(in_bucket))
        .join(previous_last.hint("merge"), ["body", "bucket"], "left")
        .withColumn("previous", F.coalesce("prev_same_bucket", "prev_bucket_last"))
    )
    gap_us = F.unix_micros("received_at") - F.unix_micros("previous")
    marked = marked.withColumn("retry", F.coalesce(gap_us <= width, F.lit(False)))
    day = utc_date(F.floor(F.unix_micros("received_at") / 1000))
    return (
        marked.groupBy(day.alias("day"), "mid")
        .agg(F.count_if("retry").alias("retries"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("retries") > 0)
    )


def alert_latency(writes: DataFrame, target_s: int = 5) -> DataFrame:
    """Delay of each alert row that the table ended with, from the end of its window to its writing.

    The latest window of an alert counts; of repeated writes of it the earliest.
    """
    final = writes.groupBy("alert_id").agg(
        F.min_by(F.struct("mid", "ts", "written_at"), F.struct(-F.col("ts"), "written_at", "write_id")).alias("w")
    )
    window_end = F.timestamp_millis(F.col("w.ts") + 1)
    late = F.unix_micros("w.written_at") - F.unix_micros(window_end)
    return final.select("alert_id", "w.mid", window_end.alias("window_end"), "w.written_at",
                        (late / 1_000_000).alias("latency_s"), (late <= target_s * 1_000_000).alias("on_time"))
