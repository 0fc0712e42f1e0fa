"""Which install channels bring orders, and which accounts act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import MS_PER_DAY, utc_text_ms
from shopflow.operators.components import connected_components


def order_channel(orders: DataFrame, startups: DataFrame) -> DataFrame:
    """Each order with its buyer's last app start at or before it.

    Starts and orders are put in time order per account and day; an order without a start on
    its own day takes the last one of the days before, of which there is one row each.  So no
    order is ever paired with all starts of a busy account.
    """
    # Of starts at the same time the smallest device and channel count, nulls first.
    starts = startups.where(F.col("uid").isNotNull()).groupBy("uid", F.col("ts").alias("ms")).agg(F.min(F.struct("mid", "ch")).alias("s"))
    starts = starts.select("uid", "ms", F.struct(F.col("ms").alias("ts"), "s.mid", "s.ch").alias("start"))
    placed = orders.select("id", F.col("user_id").alias("uid"), "total_amount", utc_text_ms("create_time").alias("ms"))
    known = placed.where(F.col("uid").isNotNull())
    steps = starts.unionByName(known, allowMissingColumns=True).withColumn("is_order", F.col("start").isNull())
    steps = steps.withColumn("day", F.floor(F.col("ms") / MS_PER_DAY))

    so_far = Window.partitionBy("uid", "day").orderBy("ms", "is_order").rowsBetween(Window.unboundedPreceding, 0)
    same_day = steps.withColumn("today", F.last("start", ignorenulls=True).over(so_far)).where("is_order")
    before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("uid", "day").agg(F.max("start").alias("latest"))
    earlier = days.select("uid", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    found = same_day.join(earlier, ["uid", "day"]).withColumn("from", F.coalesce("today", "earlier"))
    out = found.select("id", F.col("uid").alias("user_id"), "total_amount", "from.ch", "from.mid", F.col("from.ts").alias("startup_ts"))
    unknown = placed.where(F.col("uid").isNull()).select("id", F.col("uid").alias("user_id"), "total_amount")
    return out.unionByName(unknown, allowMissingColumns=True)


def channel_funnel(startups: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts per install channel that opened, clicked, filled the cart and ordered, in that order.

    Each step is one earliest time per account, so a step needs one join and a partial
    minimum, never a list of an account's events.
    """
    first = startups.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.min(F.struct("ts", "ch")).alias("first"))
    reached = first.select("uid", "first.ch", F.col("first.ts").alias("opened_at"))
    last = "opened_at"
    for evid, step in (("clickItem", "clicked_at"), ("addCart", "carted_at")):
        done = events.where((F.col("evid") == evid) & F.col("uid").isNotNull()).select("uid", "ts")
        times = done.join(reached.select("uid", F.col(last).alias("since")), "uid").where(F.col("ts") >= F.col("since"))
        reached = reached.join(times.groupBy("uid").agg(F.min("ts").alias(step)), "uid", "left")
        last = step
    bought = orders.groupBy(F.col("user_id").alias("uid")).agg(F.max(utc_text_ms("create_time")).alias("ordered_at"))
    return reached.join(bought, "uid", "left").groupBy("ch").agg(
        F.count("*").alias("opened"), F.count("clicked_at").alias("clicked"), F.count("carted_at").alias("carted"),
        F.count_if(F.col("ordered_at") >= F.col("carted_at")).alias("ordered"),
    )


def abuse_rings(alerts: DataFrame, folder: str) -> DataFrame:
    """Accounts of coupon alerts with the ring that shared devices tie them into.

    Accounts and devices are the nodes of a graph.  A mark before the text keeps them apart
    and puts accounts first, so a ring is named after its smallest account.
    """
    links = alerts.select(F.concat(F.lit("1"), "mid").alias("b"), F.explode("uids").alias("uid"))
    nodes = connected_components(links.where("uid is not null").select(F.concat(F.lit("0"), "uid").alias("a"), "b"), folder)
    count = alerts.groupBy(F.concat(F.lit("1"), "mid").alias("id")).agg(F.count("*").alias("n"))
    is_account = F.col("id").startswith("0")
    rings = nodes.join(count, "id", "left").groupBy("component").agg(
        F.count_if(is_account).alias("accounts"), F.count_if(~is_account).alias("devices"), F.sum("n").alias("alerts")
    )
    return nodes.where(is_account).join(rings, "component").select(
        F.substr("id", F.lit(2)).alias("uid"), F.substr("component", F.lit(2)).alias("ring_id"), "accounts", "devices", "alerts"
    )
