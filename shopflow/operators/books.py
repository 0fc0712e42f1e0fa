"""Daily figures as they were known at each midnight, with a revision whenever late data changes them.

A figure only grows as data arrives, so everything that counts towards a day is dated by the
first closing that can see it.  Summed per day and closing, these additions are a small table;
adding them up gives the figures at any closing without reading the feeds once per closing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import epoch_ms, utc_date
from shopflow.schemas import DAY_REVISION
from shopflow.sources.versions import VersionedTable


def _closing(day: str, arrival: Column) -> Column:
    """The first midnight after a row's arrival at which its day has ended."""
    return F.greatest(F.date_add(day, 1), F.date_add(utc_date(epoch_ms(arrival)), 1))


def additions(startups: DataFrame, stored: DataFrame, orders: DataFrame) -> DataFrame:
    """What each closing adds to each day: active devices, orders and their amount.

    ``stored`` holds active devices known from the start; ``orders`` one row per order.
    Rows without an arrival time have not arrived.  The amount is kept as an exact decimal
    and, for amounts beyond 30 digits, as a double.
    """
    seen = startups.where(F.col("arrival_ts").isNotNull()).select("mid", "log_date", _closing("log_date", F.col("arrival_ts")).alias("close_date"))
    known = stored.select("mid", "log_date", F.date_add("log_date", 1).alias("close_date"))
    devices = seen.unionByName(known).where(F.col("mid").isNotNull()).groupBy("mid", "log_date").agg(F.min("close_date").alias("close_date"))
    dau = devices.groupBy(F.col("log_date").alias("day"), "close_date").agg(F.count("*").alias("dau"))
    exact = F.col("total_amount").try_cast("decimal(38,8)")
    ordered = (
        orders.where(F.col("arrival_ts").isNotNull())
        .groupBy(F.col("create_date").alias("day"), _closing("create_date", F.col("arrival_ts")).alias("close_date"))
        .agg(F.count("*").alias("orders"), F.when(F.count(exact) == F.count("*"), F.try_sum(exact)).alias("exact"), F.sum("total_amount").alias("rough"))
    )
    return dau.join(ordered, ["day", "close_date"], "full_outer").na.fill(0, ["dau", "orders"])


def figures(added: DataFrame) -> DataFrame:
    """The figures of each day after every closing that changed them."""
    so_far = Window.partitionBy("day").orderBy("close_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.count("exact").over(so_far) == F.count("rough").over(so_far)
    amount = F.coalesce(F.when(whole, F.try_sum("exact").over(so_far).cast("double")), F.sum("rough").over(so_far), F.lit(0.0))
    return added.select("day", "close_date", F.sum("dau").over(so_far).alias("dau"), F.sum("orders").over(so_far).alias("orders"), amount.alias("order_amount"))


def close_books(spark: SparkSession, path: str, added: DataFrame, until: _dt.date) -> None:
    """Close every midnight after the last closing in the table, up to and including ``until``.

    The revisions of all these closings appear in one step, so a run that breaks off leaves no
    half-written report.  Stored revisions are never touched, and repeating a closing adds none.
    """
    table = VersionedTable(spark, path, DAY_REVISION, "close_date")
    last = table.current().notes.get("closed")
    if last is not None and until.isoformat() <= last:
        return
    due = figures(added.where(F.col("close_date") <= F.lit(until)))
    if last is not None:
        due = due.where(F.col("close_date") > F.lit(_dt.date.fromisoformat(last)))
    earlier = table.read().groupBy("day").agg(F.max("revision").alias("earlier"))
    number = F.coalesce("earlier", F.lit(0)) + F.row_number().over(Window.partitionBy("day").orderBy("close_date"))
    rows = due.join(earlier, "day", "left").withColumn("revision", number)
    # Midnight in UTC, whatever the time zone of the session.
    rows = rows.withColumn("closed_at", F.timestamp_seconds(F.unix_date("close_date") * 86_400))
    table.replace(rows, [], notes={"closed": until.isoformat()})
