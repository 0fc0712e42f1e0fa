"""Put orders on hold whose buyer took part in coupon abuse before ordering.

Orders and alerts may come in any order and may be replaced: an order by a copy that arrived
earlier, an alert by a later window of its minute.  ``out/known`` holds the version of each
that counts.  ``out/buyers`` holds the same by account, and ``out/holds`` what follows from
it.  A batch works out again only the accounts that its orders and alerts name or named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import utc_text_ms
from shopflow.operators import alerts, cdc
from shopflow.operators.holds import order_holds
from shopflow.operators.orders import state_bucket
from shopflow.plans.changes import PARSE_ORDER_SQL
from shopflow.schemas import HELD_ORDER, HOLD_BUYER, HOLD_SOURCE
from shopflow.sources.store import pick_one
from shopflow.sources.tables import stream_table
from shopflow.sources.versions import VersionedTable
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming import COUPON_ALERT_JOB_SQL, jobs
from shopflow.streaming.runner import start

ORDER, ALERT = "order", "alert"


def hold_sources(placed: DataFrame, windows: DataFrame) -> DataFrame:
    """Orders and alerts in one form; of those with the same ``source`` the lowest ``rank`` counts."""
    orders = placed.select(
        F.struct(F.lit(ORDER).alias("kind"), "id").alias("source"),
        F.struct(F.unix_micros("arrival_ts").alias("first"), F.col("change_id").alias("second"), F.col("row_no").alias("third")).alias("rank"),
        F.array("user_id").alias("uids"), F.lit(None).cast("string").alias("mid"), "total_amount", "ms",
    )
    found = alerts.with_alert_keys(windows).select(
        F.struct(F.lit(ALERT).alias("kind"), F.col("alert_id").alias("id")).alias("source"),
        F.struct((-F.col("ts")).alias("first"), F.lit(0).cast("long").alias("second"), F.lit(0).alias("third")).alias("rank"),
        F.array_distinct("uids").alias("uids"), "mid", F.lit(None).cast("double").alias("total_amount"), F.col("ts").alias("ms"),
    )
    return orders.union(found).withColumn("bucket", state_bucket(F.col("source.id")))


def start_holds(feed: DataFrame, changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hold table up to date from the log feed and the change feed."""
    placed = cdc.order_copies(cdc.messages(changes)).select(
        F.struct("id", "user_id", "total_amount", utc_text_ms("create_time").alias("ms"), "arrival_ts", "change_id", "row_no").alias("placed")
    )
    panes = jobs.alert_panes(feed).select(F.struct("*").alias("closed"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known, buyers, holds = (
            VersionedTable(spark, f"{out}/{name}", schema, "bucket")
            for name, schema in (("known", HOLD_SOURCE), ("buyers", HOLD_BUYER), ("holds", HELD_ORDER))
        )
        held = [batch.persist()]
        try:
            closed = batch.where(F.col("closed").isNotNull()).select("closed.*").where(F.col("mid") != jobs.FLUSH_MID)
            new = hold_sources(batch.where(F.col("placed").isNotNull()).select("placed.*"), alerts.pane_alert_windows(closed)).persist()
            held.append(new)
            parts = [row[0] for row in new.select("bucket").distinct().collect()]
            if not parts:
                return
            stored, named = known.read(parts), new.select("source").distinct()
            merged = pick_one(stored.unionByName(new), ["source"], [F.col("rank")]).persist()
            held.append(merged)
            current = merged.join(named, "source", "left_semi").select("source", F.explode("uids").alias("uid"), "mid", "total_amount", "ms")
            current = current.where(F.col("uid").isNotNull()).withColumn("bucket", state_bucket(F.col("uid")))
            former = stored.join(named, "source", "left_semi").select(F.explode("uids").alias("uid")).where(F.col("uid").isNotNull())
            touched = [r[0] for r in current.select("bucket").union(former.select(state_bucket(F.col("uid")))).distinct().collect()]
            if touched:
                buyers.replace(buyers.read(touched).join(named, "source", "left_anti").unionByName(current), touched)
                holds.replace(_holds(buyers.read(touched)), touched)
            # Last, so that a batch that broke off is worked out again from the same former state.
            known.replace(merged, parts)
        finally:
            for frame in held:
                frame.unpersist()

    return start(placed.unionByName(panes, allowMissingColumns=True), checkpoint, apply, trigger)


def _holds(buyers: DataFrame) -> DataFrame:
    kind, name = F.col("source.kind"), F.col("source.id")
    orders = buyers.where(kind == ORDER).select(name.alias("id"), F.col("uid").alias("user_id"), "total_amount", "ms")
    mentions = buyers.where(kind == ALERT).select("uid", name.alias("alert_id"), "mid", "ms")
    return order_holds(orders, mentions).withColumn("bucket", state_bucket(F.col("user_id")))


def held_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders on hold, with the alerts against them."""
    return VersionedTable(spark, f"{out}/holds", HELD_ORDER, "bucket").read().drop("bucket")


def order_hold_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay both feeds through the hold job; return the orders on hold."""
    run = new_run_dir(spark, "order_hold_job")

    def start_query(feed: DataFrame) -> StreamingQuery:
        changes = stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True)
        return start_holds(feed, changes, f"{run}/out", f"{run}/checkpoint")

    jobs.replay_to_last_window(spark, root, f"{run}/control", start_query, max_files_per_trigger, ("log_feed", "db_changes"))
    return held_orders(spark, f"{run}/out")


# Orders on hold after both feeds (DuckDB).
ORDER_HOLD_SQL = f"""
WITH a AS (SELECT DISTINCT alert_id, mid, ts, unnest(uids) AS uid FROM ({COUPON_ALERT_JOB_SQL})),
o AS (SELECT id, user_id, total_amount, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS ms FROM ({PARSE_ORDER_SQL}))
SELECT o.id, o.user_id, o.total_amount, count(*) AS alerts, count(DISTINCT a.mid) AS devices,
  first(a.alert_id ORDER BY a.ts DESC, a.alert_id) AS last_alert_id
FROM o JOIN a ON a.uid = o.user_id AND a.ts < o.ms
GROUP BY o.id, o.user_id, o.total_amount
"""
