"""Dashboard reports: day totals and hourly series of active devices and order amount,
today against yesterday, and the hour-to-value maps the dashboard receives."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import hour_spine, money_sum


def report_dates(day: str | _dt.date | None = None) -> tuple[_dt.date, _dt.date]:
    """The report date, today (UTC) if none is given, and the day before; an invalid date raises ValueError."""
    if day is None:
        day = _dt.datetime.now(_dt.timezone.utc).date()
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return d, d - _dt.timedelta(days=1)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def dau_total(first: DataFrame, day: str | None = None) -> DataFrame:
    """Active devices on the day: the number of first-startup rows of that date."""
    d, _ = report_dates(day)
    return count_rows(first.where(F.col("log_date") == F.lit(d)), "dau")


def dau_hourly(first: DataFrame, day: str | None = None) -> DataFrame:
    """Devices per hour of their first startup on the day; empty hours are absent."""
    d, _ = report_dates(day)
    return first.where(F.col("log_date") == F.lit(d)).groupBy("log_hour").agg(F.count(F.lit(1)).alias("devices"))


def fill_hours(spark: SparkSession, hourly: DataFrame, hour_col: str, value_col: str, zero) -> DataFrame:
    """All 24 hours, with ``zero`` where ``hourly`` has no row."""
    spine = hour_spine(spark)
    joined = spine.join(hourly.withColumnRenamed(hour_col, "hour"), "hour", "left")
    return joined.select(F.col("hour").alias(hour_col), F.coalesce(F.col(value_col), F.lit(zero)).alias(value_col))


def vs_yesterday(
    spark: SparkSession, rows: DataFrame, day: str, date_col: str, hour_col: str, value: Column, zero, out_type: str
) -> DataFrame:
    """24 rows (hour, today, yesterday) from one pass over both dates."""
    d, y = report_dates(day)
    both = rows.where(F.col(date_col).isin(F.lit(d), F.lit(y)))
    hourly = both.groupBy(F.col(hour_col).alias("hour")).agg(
        value(F.col(date_col) == F.lit(d)).alias("today"),
        value(F.col(date_col) == F.lit(y)).alias("yesterday"),
    )
    spine = hour_spine(spark)
    return spine.join(hourly, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today"), F.lit(zero)).cast(out_type).alias("today"),
        F.coalesce(F.col("yesterday"), F.lit(zero)).cast(out_type).alias("yesterday"),
    )


def hourly_vs_yesterday_dau(spark: SparkSession, first: DataFrame, day: str | None = None) -> DataFrame:
    return vs_yesterday(spark, first, day, "log_date", "log_hour", lambda cond: F.count_if(cond), 0, "bigint")


def hourly_vs_yesterday_orders(spark: SparkSession, orders: DataFrame, day: str | None = None) -> DataFrame:
    return vs_yesterday(
        spark, orders, day, "create_date", "create_hour",
        lambda cond: money_sum(F.when(cond, F.col("total_amount"))), 0.0, "double",
    )


def order_amount_total(orders: DataFrame, day: str | None = None) -> DataFrame:
    """Amount of all orders created on the day, regardless of status; 0.0 for none."""
    d, _ = report_dates(day)
    day_orders = orders.where(F.col("create_date") == F.lit(d))
    return day_orders.agg(F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("amount"))


def order_amount_hourly(orders: DataFrame, day: str | None = None) -> DataFrame:
    """Amount per creation hour on the day; hours without orders are absent."""
    d, _ = report_dates(day)
    return (
        orders.where(F.col("create_date") == F.lit(d))
        .groupBy("create_hour")
        .agg(money_sum("total_amount").alias("amount"))
    )


def new_devices(history: DataFrame, day: str | None = None) -> DataFrame:
    """Devices whose earliest date in the history (stored and new rows) is the day."""
    d, _ = report_dates(day)
    firsts = history.where(F.col("log_date") <= F.lit(d)).groupBy("mid").agg(F.min("log_date").alias("first_day"))
    return count_rows(firsts.where(F.col("first_day") == F.lit(d)), "new_mid")


def realtime_total(dau: DataFrame, new_mid: DataFrame, amount: DataFrame) -> DataFrame:
    """The three headline figures, stacked in display order."""
    def row(df: DataFrame, value: str, pos: int, key: str, name: str) -> DataFrame:
        return df.select(
            F.lit(pos).cast("int").alias("pos"), F.lit(key).alias("id"), F.lit(name).alias("name"),
            F.col(value).cast("double").alias("value"),
        )

    return (
        row(dau, "dau", 1, "dau", "daily active devices")
        .unionByName(row(new_mid, "new_mid", 2, "new_mid", "new devices"))
        .unionByName(row(amount, "amount", 3, "order_amount", "order amount"))
    )


def hour_map(day: _dt.date) -> Column:
    """Aggregate folding the (hour, value) rows of one day into a map sorted by hour."""
    entry = F.when(F.col("day") == F.lit(day), F.struct(F.col("hour").alias("key"), F.col("value")))
    return F.map_from_entries(F.array_sort(F.collect_list(entry)))


def hour_map_report(
    dau_rows: DataFrame, order_rows: DataFrame, day: str, metrics: tuple[str, ...] = ("dau", "order_amount")
) -> DataFrame:
    """Rows (metric, today, yesterday) with hour-to-value maps; unknown metrics give no row.

    ``dau_rows`` are first startups (log_date, log_hour); ``order_rows`` parsed orders.
    """
    d, y = report_dates(day)
    dau = (
        dau_rows.where(F.col("log_date").isin(F.lit(d), F.lit(y)))
        .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("metric", F.lit("dau"))
    )
    amount = (
        order_rows.where(F.col("create_date").isin(F.lit(d), F.lit(y)))
        .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
        .agg(money_sum("total_amount").alias("value"))
        .withColumn("metric", F.lit("order_amount"))
    )
    hourly = dau.unionByName(amount).where(F.col("metric").isin(*metrics))

    known = hourly.sparkSession.createDataFrame([(m,) for m in metrics if m in ("dau", "order_amount")], "metric string")
    maps = hourly.groupBy("metric").agg(hour_map(d).alias("today"), hour_map(y).alias("yesterday"))
    empty = F.create_map().cast("map<string,double>")
    return known.join(maps, "metric", "left").select(
        "metric", F.coalesce("today", empty).alias("today"), F.coalesce("yesterday", empty).alias("yesterday")
    )


def day_spine(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """One row per date from first_day to last_day inclusive, column ``day``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_dt.date.fromisoformat(first_day)), F.lit(_dt.date.fromisoformat(last_day)))).alias("day")
    )


def day_hour_spine(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every (day, hour) of the range, built by generators rather than a join."""
    return day_spine(spark, first_day, last_day).select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    ).select("day", F.lpad(F.col("_h").cast("string"), 2, "0").alias("hour"))


def hourly_forecast(report: DataFrame, days: int = 14, least: int = 7) -> DataFrame:
    """Each hour's expected value: the median of the same hour on up to ``days`` days before.

    ``report`` has one row per metric, day and hour.  The first ``least`` days have too little
    history and get no forecast.  The median ignores single hours out of line, such as one large order.
    """
    before = Window.partitionBy("metric", "hour").orderBy("day").rowsBetween(-days, -1)
    known = report.withColumn("past", F.array_sort(F.collect_list("value").over(before))).where(F.size("past") >= least)
    low, high = F.expr("past[int((size(past) - 1) / 2)]"), F.expr("past[int(size(past) / 2)]")
    return known.select("metric", "day", "hour", ((low + high) / 2).alias("forecast"), "value")
