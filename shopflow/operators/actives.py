"""Daily active devices: first startup per device and day, deduplication against the
stored table, and the device-level activity summaries built on the same logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schemas import DAU_COLUMNS
from shopflow.sources.store import pick_one

# Tie-break order after ts: the remaining startup fields as text, nulls first.
TIE_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]


def first_startup(startups: DataFrame) -> DataFrame:
    """Each device's earliest startup of each UTC day, as a whole row.

    ``min_by`` over (ts, remaining fields, log_offset) runs as a partial hash
    aggregate: a device sending a large share of all startups is combined per
    input partition before the shuffle instead of being sorted in one task.
    """
    rows = startups.where(F.col("mid").isNotNull()).select(*DAU_COLUMNS, "log_offset")
    order = [F.col("ts"), *[F.col(c) for c in TIE_FIELDS], F.col("log_offset")]
    return pick_one(rows, ["mid", "log_date"], order).select(*DAU_COLUMNS)


def stored_keys(stored: DataFrame) -> DataFrame:
    """Distinct (mid, log_date) keys of a stored DAU table (copies collapse)."""
    return stored.select("mid", "log_date").distinct()


def unseen_devices(startups: DataFrame, stored: DataFrame) -> DataFrame:
    """Startups whose (mid, log_date) is not yet stored (a left anti join)."""
    return startups.where(F.col("mid").isNotNull()).join(stored_keys(stored), ["mid", "log_date"], "left_anti")


def dedup_counts(startups: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day: startups before and after dropping stored devices, and new distinct devices."""
    marked = startups.where(F.col("mid").isNotNull()).join(
        stored_keys(stored).withColumn("_stored", F.lit(True)), ["mid", "log_date"], "left"
    )
    passes = F.col("_stored").isNull()
    return marked.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(passes).alias("after"),
        F.count_distinct(F.when(passes, F.col("mid"))).alias("new_devices"),
    )


def segment_actives(first: DataFrame) -> DataFrame:
    """Daily active devices per (area, os, ch, vs) exactly as stored on the first startup."""
    return first.groupBy("log_date", "area", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("devices"))


def device_daily_activity(events: DataFrame) -> DataFrame:
    """Per device and day: coupon accounts and items, event count, and whether an item was clicked."""
    coupon = F.col("evid") == "coupon"
    return (
        events.where(F.col("mid").isNotNull())
        .groupBy("mid", "log_date")
        .agg(
            F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
            F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
            F.count(F.lit(1)).alias("n_events"),
            F.coalesce(F.bool_or(F.col("evid") == "clickItem"), F.lit(False)).alias("clicked"),
        )
    )


def shared_devices(startups: DataFrame, events: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices used by ``min_accounts`` or more accounts in one day.

    Distinct accounts are found by a first aggregation on (day, device, account),
    which combines map-side, then counted per device.
    """
    logs = startups.select("log_date", "mid", "uid", F.lit(False).alias("coupon")).unionByName(
        events.select("log_date", "mid", "uid", F.coalesce(F.col("evid") == "coupon", F.lit(False)).alias("coupon"))
    )
    accounts = (
        logs.where(F.col("mid").isNotNull() & F.col("uid").isNotNull())
        .groupBy("log_date", "mid", "uid")
        .agg(F.bool_or("coupon").alias("coupon"))
    )
    return (
        accounts.groupBy("log_date", "mid")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if("coupon").alias("coupon_accounts"))
        .where(F.col("accounts") >= min_accounts)
    )


def approx_daily_devices(startups: DataFrame, events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day and area (mergeable partial sketches)."""
    logs = startups.select("log_date", "area", "mid").unionByName(events.select("log_date", "area", "mid"))
    return (
        logs.where(F.col("mid").isNotNull())
        .groupBy("log_date", "area")
        .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est"))
    )


def approx_span_devices(startups: DataFrame, events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct devices and accounts per operating system."""
    logs = startups.select("os", "mid", "uid").unionByName(events.select("os", "mid", "uid"))
    return logs.groupBy("os").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est"),
        F.approx_count_distinct("uid", rsd).cast("double").alias("accounts_est"),
    )


def merged_dau(stored: DataFrame, first: DataFrame) -> DataFrame:
    """The DAU table a keyed merge of ``first`` into ``stored`` produces, as a query.

    Per (mid, log_date) the smaller ts wins and the stored row wins ties, exactly
    as :func:`shopflow.sources.store.merge_into` applies it to the stored table.
    """
    candidates = stored.select(*DAU_COLUMNS, F.lit(0).alias("_origin")).unionByName(
        first.select(*DAU_COLUMNS, F.lit(1).alias("_origin"))
    )
    return pick_one(candidates, ["mid", "log_date"], [F.col("ts"), F.col("_origin")]).select(*DAU_COLUMNS)


def device_retention(dau: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per day: active devices, and how many of them are active again ``k`` days later.

    Counts and rates are null where the later day lies after the last day of the table.
    Each device's days are gathered once, at most one entry per calendar day.
    """
    days = dau.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    active = days.select("days", F.explode("days").alias("day"))
    back = [F.count_if(F.array_contains("days", F.date_add("day", k))).alias(f"_back_{k}") for k in offsets]
    daily = active.groupBy("day").agg(F.count(F.lit(1)).alias("devices"), *back)
    # One row per day is left here.
    last = F.max("day").over(Window.partitionBy())
    known = daily.select("day", "devices", *[F.when(F.date_add("day", k) <= last, F.col(f"_back_{k}")).alias(f"returned_{k}d") for k in offsets])
    return known.select("*", *[(F.col(f"returned_{k}d") / F.col("devices")).alias(f"rate_{k}d") for k in offsets])
