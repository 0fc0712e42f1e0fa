"""The streaming jobs: log intake, change forwarding, daily actives, orders, coupon
alerts, sale detail and the user table.

Each ``start_*`` function builds and starts one streaming query from a source
stream and an output folder; the stateless steps are the same operators the
batch queries use.  The ``*_job`` functions of :mod:`shopflow.streaming` replay a
folder of input tables through these queries and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from shopflow.functions import text_date, user_age
from shopflow.operators import actives, alerts, cdc, intake, orders, sales
from shopflow.schemas import ALERT, DAU, DAU_COLUMNS, LOG_FEED, ORDER_TABLE, SALE, SALE_SIDE, USER_STATE, USER_TABLE
from shopflow.sources import store
from shopflow.sources.tables import stream_table
from shopflow.sources.versions import VersionedTable
from shopflow.streaming.runner import replay_partitions, run_to_end, start, write_batch

# Logs arriving later than this after their receive time are ignored by the jobs.
DAU_MAX_LATENESS = "24 hours"
ALERT_MAX_LATENESS = "10 seconds"
# Order lines join orders that arrive at most this long before or after them.
SALE_JOIN_BOUND_S = sales.ONE_HOUR
# An order or line can be joined for an hour, and change entries can come two hours out of order.
JOINABLE = "3 hours"
# How long its id is remembered.  It must exceed the delay of any redelivered copy.
ARRIVAL_SLACK = "6 hours"


def _late(limit: str):
    return F.col("arrival_ts") > F.col("received_at") + F.expr(f"INTERVAL {limit}")


# ---------------------------------------------------------------- log intake


def start_log_intake(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stamp and route logs: topic folders, a daily JSON-lines archive and a reject table.

    One pass over the feed per micro-batch: the batch is parsed and stamped once,
    cached for the three writes and released afterwards.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = intake.stamped_logs(intake.parse_logs(batch)).persist()
        try:
            write_batch(intake.routed_messages(parsed), f"{out}/topics", batch_id, ["topic"])
            write_batch(intake.archive_lines(parsed).select("value", "log_date"), f"{out}/archive", batch_id,
                        ["log_date"], fmt="text")
            write_batch(intake.log_rejects(parsed), f"{out}/rejects", batch_id)
        finally:
            parsed.unpersist()

    return start(feed, checkpoint, publish, trigger)


# ---------------------------------------------------------------- change forwarding


def start_cdc_forward(changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Filter, route and flatten change entries into one folder per topic."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(cdc.forward(batch).drop("fields"), f"{out}/topics", batch_id, ["topic"])

    return start(changes, checkpoint, publish, trigger)


# ---------------------------------------------------------------- daily actives


def dau_updates(feed: DataFrame) -> DataFrame:
    """Streaming first startup per device and UTC day.

    A one-day event-time window per device keeps the earliest startup with
    ``min_by``; the 24-hour watermark drops the state of a day once it can no
    longer change.  Update mode emits only keys that changed in the batch.
    """
    startups = intake.parse_startup(intake.parse_logs(feed)).where(F.col("mid").isNotNull())
    # Per micro-batch counters, reported in the query progress under "dau_intake".
    startups = startups.observe(
        "dau_intake",
        F.count(F.lit(1)).alias("startups"),
        F.count_if(_late(DAU_MAX_LATENESS)).alias("too_late"),
    ).where(~_late(DAU_MAX_LATENESS))
    order = F.struct("ts", *actives.TIE_FIELDS, "log_offset")
    row = F.struct(*DAU_COLUMNS)
    return (
        startups.withWatermark("received_at", DAU_MAX_LATENESS)
        .groupBy(F.window("received_at", "1 day"), "mid")
        .agg(F.min_by(row, order).alias("first"))
        .select("first.*")
    )


def start_dau(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each device's first startup per day in the DAU table (keyed merge, earliest wins).

    Of startups at the same millisecond, a row that was in the table before the job wins.
    Rows that the job wrote itself are marked, so that a later batch can still replace one
    by a startup that comes first in the full order.
    """
    marked = StructType([*DAU.fields, StructField("streamed", IntegerType())])
    earliest = [F.col("ts"), F.coalesce("streamed", F.lit(0)), *[F.col(c) for c in actives.TIE_FIELDS]]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("streamed", F.lit(1))
        store.merge_into(batch.sparkSession, table, rows, marked, ["mid", "log_date"], ["log_date"], earliest)

    return start(dau_updates(feed), checkpoint, merge, trigger, output_mode="update")


# ---------------------------------------------------------------- orders


def flag_batch(batch_orders: DataFrame, state: DataFrame) -> DataFrame:
    """First-order flags of one batch against the stored state.

    A recorded first order stays '1' when redelivered; other orders of known users
    are '0'; for new users the batch's earliest order by (arrival_ts,
    create_time, id) is '1'.
    """
    known = state.where(F.col("if_first_order") == "1").select("user_id", F.col("first_order_id").alias("_first"))
    joined = batch_orders.join(known, "user_id", "left")
    firsts = (
        joined.where(F.col("user_id").isNotNull() & F.col("_first").isNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("arrival_ts", "create_time", "id")).alias("f"))
        .select("user_id", F.col("f.id").alias("id"), F.lit(True).alias("_new_first"))
    )
    flagged = joined.join(firsts, ["user_id", "id"], "left")
    flag = F.when(F.col("_first").isNotNull() & (F.col("_first") == F.col("id")), "1").when(
        F.col("_new_first"), "1"
    ).otherwise("0")
    return flagged.withColumn("if_first_order", flag).drop("_first", "_new_first")


def start_orders(
    changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse, flag and store orders; record first orders in the write-once state table.

    Both tables only ever gain keys (an order's first arrival wins), so each
    batch appends its new keys instead of rewriting whole day partitions.
    """
    order_table, state_table, rejects = f"{out}/orders", f"{out}/state", f"{out}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = cdc.messages(batch).persist()
        try:
            write_batch(cdc.order_rejects(messages), rejects, batch_id)
            parsed = cdc.parse_order(messages)
            users = parsed.where(F.col("user_id").isNotNull()).select(
                orders.state_bucket(F.col("user_id")).alias("bucket")
            ).distinct()
            state = (
                store.read_buckets(spark, state_table, users, schema=USER_STATE)
                if store.table_exists(spark, state_table)
                else store.read_keyed(spark, state_table, USER_STATE)
            )
            flagged = flag_batch(parsed, state).persist()
            store.insert_new(spark, state_table, orders.new_state_rows(flagged), USER_STATE,
                             ["user_id"], ["bucket"])
            store.insert_new(spark, order_table, flagged, ORDER_TABLE, ["id"], ["create_date"],
                             [F.col("arrival_ts")])
            flagged.unpersist()
        finally:
            messages.unpersist()

    return start(changes, checkpoint, process, trigger)


# ---------------------------------------------------------------- coupon alerts


def alert_panes(feed: DataFrame) -> DataFrame:
    """Streaming per-slot summaries of 10-minute event panes, closed by a 10 s watermark.

    The state holds each event's slot in two overlapping panes, not in every
    five-minute window it belongs to (60 of them), and no state row grows beyond
    one device's events of five seconds.
    """
    events = intake.parse_event(intake.parse_logs(feed)).where(F.col("mid").isNotNull() & ~_late(ALERT_MAX_LATENESS))
    return alerts.pane_slots(events.withWatermark("received_at", ALERT_MAX_LATENESS), "received_at")


def start_alerts(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Closed panes -> exact 5 min / 5 s alerting windows -> one alert per device and minute.

    Append mode emits a pane once the watermark passes its end, so a late click
    can still cancel a window; written alerts are never withdrawn.  A window is
    reported when its pane closes, at most five minutes after the window itself.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        closed = batch.where(F.col("mid") != FLUSH_MID).persist()
        try:
            windows = alerts.pane_alert_windows(closed)
            rows = alerts.with_alert_keys(windows).select(*alerts.ALERT_COLUMNS)
            store.merge_into(batch.sparkSession, table, rows, ALERT, ["alert_id"], ["alert_day"], [-F.col("ts")])
        finally:
            closed.unpersist()

    return start(alert_panes(feed), checkpoint, merge, trigger)


# A synthetic end-of-input event that moves the watermark past every real window.
FLUSH_MID = "__end_of_input__"


def flush_row(spark: SparkSession) -> DataFrame:
    """One far-future event; replaying it after the input closes the last windows."""
    return spark.sql(
        "SELECT CAST(-1 AS BIGINT) AS log_offset, 0 AS partition_no, "
        f"'{{\"type\":\"event\",\"mid\":\"{FLUSH_MID}\"}}' AS body, "
        "TIMESTAMP'9000-01-01 00:00:00Z' AS received_at, TIMESTAMP'9000-01-01 00:00:00Z' AS arrival_ts"
    )


def replay_to_last_window(
    spark: SparkSession, root: str, control: str, start_query: Callable[[DataFrame], StreamingQuery],
    max_files_per_trigger: int | None = None, tables: Sequence[str] = ("log_feed",),
) -> None:
    """Replay the log feed through a query over alert panes, and close the last windows.

    The query reads the feed together with a control folder holding one far-future event that
    moves the watermark past every window, so append mode emits them; the sink drops the
    marker.  When the feed is replayed in several micro-batches the marker is added only after
    them (a second, short replay), since it would otherwise make the later batches late.
    ``tables`` names all tables that the query reads.
    """
    spark.createDataFrame([], LOG_FEED).write.parquet(control)

    def replay() -> None:
        stream = stream_table(spark, root, "log_feed", max_files_per_trigger, spread=True)
        with replay_partitions(spark, root, *tables):
            run_to_end(start_query(stream.unionByName(spark.readStream.schema(LOG_FEED).parquet(control))))

    if max_files_per_trigger is not None:
        replay()
    flush_row(spark).write.mode("append").parquet(control)
    replay()


# ---------------------------------------------------------------- sale detail


def sale_sides(messages: DataFrame) -> DataFrame:
    """Valid orders and order lines in one form, placed by a hash of the order id."""
    placed = cdc.order_messages(messages).where(F.col("reason").isNull()).select(
        F.lit("order").alias("kind"), "id", F.col("id").alias("order_id"), "arrival_ts", "change_id", "row_no",
        F.struct("user_id", "order_status", "create_time", text_date("create_time").alias("create_date")).alias("placed"),
        F.lit(None).cast(SALE_SIDE["line"].dataType).alias("line"),
    )
    lines = cdc.order_detail_rows(messages).select(
        F.lit("line").alias("kind"), "id", "order_id", "arrival_ts", "change_id", "row_no",
        F.lit(None).cast(SALE_SIDE["placed"].dataType).alias("placed"),
        F.struct("sku_id", "sku_name", "order_price").alias("line"),
    )
    known = placed.union(lines).where(F.col("id").isNotNull() & F.col("order_id").isNotNull())
    return known.withColumn("bucket", orders.state_bucket(F.col("order_id")))


def joined_sales(sides: DataFrame) -> DataFrame:
    """Sales among remembered orders and lines, with the arrival times of both."""
    placed = sides.where(F.col("placed").isNotNull()).select("id", "placed.*", "arrival_ts")
    lines = sides.where(F.col("line").isNotNull()).select("id", "order_id", "line.*", "arrival_ts")
    return sales.sale_interval_join(placed, lines, SALE_JOIN_BOUND_S, SALE_JOIN_BOUND_S, keep_arrivals=True)


def users_as_of(sale_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per sale, the user message with the highest change_id that had arrived when the sale formed."""
    formed = F.greatest("o_arrival", "d_arrival")
    candidates = sale_rows.select("order_detail_id", "user_id", formed.alias("formed")).join(
        history.select(F.col("id").alias("user_id"), F.col("arrival_ts").alias("u_arrival"), "change_id", "row_no",
                       "login_name", "user_level", "birthday", "gender"),
        "user_id",
    ).where(F.col("u_arrival") <= F.col("formed"))
    latest = candidates.groupBy("order_detail_id").agg(
        F.max_by(F.struct("user_level", "birthday", "gender"), F.struct("change_id", "row_no")).alias("u")
    )
    return latest.select("order_detail_id", F.col("u.user_level").alias("user_level"),
                         F.col("u.birthday").alias("birthday"), F.col("u.gender").alias("gender"))


def start_sales(
    changes: DataFrame, out: str, checkpoint: str, as_of: str, trigger: dict | None = None
) -> StreamingQuery:
    """Join orders and lines, add the buyer as known when the sale formed, and store sales by dt.

    The first copy to arrive of every order and line is kept in ``out/waiting``, whatever
    order a batch delivers copies in.  User messages are stored before the batch's sales are
    made.  The state is written last, so a batch that is repeated finds its sales stored.
    """
    history_path, table = f"{out}/user_history", f"{out}/sales"
    history_schema = cdc.parse_user(cdc.messages(changes)).schema.add("bucket", "integer")

    def store_sales(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = VersionedTable(spark, f"{out}/waiting", SALE_SIDE, "bucket")
        messages = cdc.messages(batch).persist()
        users = cdc.parse_user(messages).where(F.col("id").isNotNull())
        write_batch(users.withColumn("bucket", orders.state_bucket(F.col("id"))), history_path, batch_id, ["bucket"])
        new = sale_sides(messages).persist()
        held = [messages, new]
        try:
            found = new.groupBy("bucket").agg(F.max(F.unix_micros("arrival_ts"))).collect()
            if not found:
                return
            buckets = [bucket for bucket, _ in found]
            clock = max([latest for _, latest in found] + [waiting.current().notes.get("clock", 0)])
            first = store.pick_one(
                waiting.read(buckets).unionByName(new), ["kind", "id"], [F.col("arrival_ts"), F.col("change_id"), F.col("row_no")]
            ).persist()
            held.append(first)
            rows = joined_sales(first.join(new.select("order_id").distinct(), "order_id", "left_semi")).persist()
            held.append(rows)
            attrs = users_as_of(rows, spark.read.schema(history_schema).parquet(history_path))
            enriched = rows.join(attrs, "order_detail_id", "left").select(
                *sales.SALE_COLUMNS,
                F.when(F.col("gender") != "", F.col("gender")).alias("user_gender"),
                "user_level",
                user_age("birthday", as_of).alias("user_age"),
            )
            store.insert_new(spark, table, enriched, SALE, ["order_detail_id"], ["dt"])

            def within(span: str):
                return F.col("arrival_ts") >= F.timestamp_micros(F.lit(clock)) - F.expr(f"INTERVAL {span}")

            joinable = [F.when(within(JOINABLE), F.col(c)).alias(c) for c in ("placed", "line")]
            kept = first.where(within(ARRIVAL_SLACK)).select(*[c for c in first.columns if c not in ("placed", "line")], *joinable)
            waiting.replace(kept, buckets, notes={"clock": clock})
        finally:
            for frame in held:
                frame.unpersist()

    return start(changes, checkpoint, store_sales, trigger)


# ---------------------------------------------------------------- user table


def start_user_table(changes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest message of each user: keyed merge where the higher (change_id, row_no) wins."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        users = cdc.parse_user(cdc.messages(batch)).where(F.col("id").isNotNull())
        rows = users.withColumn("bucket", orders.state_bucket(F.col("id")))
        store.merge_into(batch.sparkSession, table, rows, USER_TABLE, ["id"], ["bucket"],
                         [-F.col("change_id"), -F.col("row_no")])

    return start(changes, checkpoint, merge, trigger)
