"""Orders of buyers who took part in coupon abuse before they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import MS_PER_DAY


def order_holds(orders: DataFrame, mentions: DataFrame) -> DataFrame:
    """Orders with at least one alert that names the buyer before the order was placed.

    ``orders`` has id, user_id, total_amount and ms (when it was placed); ``mentions`` has one
    row per alert and account: uid, alert_id, mid and ms.  Alerts and orders are put in time
    order per account and day, and the days before come in as one row of totals each, so no
    order is paired with all alerts of a busy account.
    """
    named = mentions.select("uid", "ms", F.lit(1).alias("alert"), F.struct((-F.col("ms")).alias("ago"), "alert_id").alias("last"))
    devices = mentions.groupBy("uid", "mid").agg(F.min("ms").alias("ms")).select("uid", "ms", F.lit(1).alias("device"))
    placed = orders.where(F.col("user_id").isNotNull() & F.col("ms").isNotNull()).select(
        F.col("user_id").alias("uid"), "ms", F.struct("id", "total_amount").alias("placed")
    )
    steps = named.unionByName(devices, allowMissingColumns=True).unionByName(placed, allowMissingColumns=True)
    steps = steps.withColumn("day", F.floor(F.col("ms") / MS_PER_DAY))

    # An alert of the same millisecond isn't earlier, so orders come first.
    today = Window.partitionBy("uid", "day").orderBy("ms", F.col("placed").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = {"alert": F.sum, "device": F.sum, "last": F.min}
    same_day = steps.select("uid", "day", "placed", *[of(c).over(today).alias(c) for c, of in totals.items()]).where(F.col("placed").isNotNull())
    days = steps.groupBy("uid", "day").agg(*[of(c).alias(c) for c, of in totals.items()])
    earlier = days.select("uid", "day", *[of(c).over(before).alias(f"{c}_before") for c, of in totals.items()])

    def both(name: str):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    return same_day.join(earlier, ["uid", "day"]).where(both("alert") > 0).select(
        "placed.id", F.col("uid").alias("user_id"), "placed.total_amount", both("alert").alias("alerts"),
        both("device").alias("devices"), F.coalesce("last", "last_before")["alert_id"].alias("last_alert_id"),
    )
