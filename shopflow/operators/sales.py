"""Sales: order lines joined to their orders, buyer attributes, and the search,
paging and share reports over the sale table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import money_sum, user_age

SALE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name", "sku_price", "dt",
]
USER_COLUMNS = ["user_gender", "user_level", "user_age"]
ENRICHED_COLUMNS = SALE_COLUMNS + USER_COLUMNS
SEARCH_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "order_status"]

ONE_HOUR = 3600


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
        F.col("create_date").alias("dt"), F.col("arrival_ts").alias("o_arrival"),
    )


def _lines(details: DataFrame) -> DataFrame:
    return details.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"), "sku_id", "sku_name",
        F.col("order_price").alias("sku_price"), F.col("arrival_ts").alias("d_arrival"),
    )


def order_detail_outer(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Full outer pairing of orders and lines on order id, with which side is present."""
    o = orders.select(F.col("id").alias("o_id"))
    d = details.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"))
    joined = o.join(d, F.col("o_id") == F.col("d_order_id"), "full_outer")
    return joined.select(
        F.coalesce("o_id", "d_order_id").alias("order_id"),
        "order_detail_id",
        F.col("o_id").isNotNull().alias("has_order"),
        F.col("order_detail_id").isNotNull().alias("has_line"),
    )


def arrival_window(max_early_s: int | None, max_late_s: int | None) -> Column:
    """Line arrival within [order arrival - max_early, order arrival + max_late]; None removes a bound."""
    cond = F.lit(True)
    if max_early_s is not None:
        cond = cond & (F.col("d_arrival") >= F.col("o_arrival") - F.expr(f"INTERVAL {int(max_early_s)} SECONDS"))
    if max_late_s is not None:
        cond = cond & (F.col("d_arrival") <= F.col("o_arrival") + F.expr(f"INTERVAL {int(max_late_s)} SECONDS"))
    return cond


def sale_interval_join(
    orders: DataFrame,
    details: DataFrame,
    max_early_s: int | None = ONE_HOUR,
    max_late_s: int | None = ONE_HOUR,
    keep_arrivals: bool = False,
) -> DataFrame:
    """Each line joined to its order when their arrivals are within the bounds (inner join).

    Orders and lines are one row per id, so each line appears at most once.  The
    equi-key is the order id; the time bound is a join condition, which a
    streaming join also uses to evict state.
    """
    joined = _lines(details).join(
        _orders(orders), (F.col("d_order_id") == F.col("o_id")) & arrival_window(max_early_s, max_late_s), "inner"
    )
    extra = ["o_arrival", "d_arrival"] if keep_arrivals else []
    return joined.select(F.col("o_id").alias("order_id"), *[c for c in SALE_COLUMNS if c != "order_id"], *extra).select(
        *SALE_COLUMNS, *extra
    )


def unmatched_order_lines(orders: DataFrame, details: DataFrame, max_early_s: int = ONE_HOUR, max_late_s: int = ONE_HOUR) -> DataFrame:
    """Lines that form no sale: 'no_order', or 'outside_window' with the arrival gap in seconds."""
    joined = _lines(details).join(_orders(orders), F.col("d_order_id") == F.col("o_id"), "left")
    inside = arrival_window(max_early_s, max_late_s)
    gap = (F.unix_micros("d_arrival") - F.unix_micros("o_arrival")) / 1_000_000
    return joined.where(F.col("o_id").isNull() | ~inside).select(
        "order_detail_id",
        F.col("d_order_id").alias("order_id"),
        F.when(F.col("o_id").isNull(), F.lit("no_order")).otherwise(F.lit("outside_window")).alias("reason"),
        F.when(F.col("o_id").isNotNull(), gap.cast("long")).alias("gap_s"),
    )


def user_attributes(users: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Buyer gender (empty text is null), level and age in whole 365-day periods."""
    return users.select(
        F.col("id").alias("_uid"),
        F.when(F.col("gender") != "", F.col("gender")).alias("user_gender"),
        F.col("user_level"),
        user_age("birthday", as_of).alias("user_age"),
    )


def sale_user_enrich(sales: DataFrame, latest_users: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Sales with buyer attributes; unknown users leave nulls and the sale intact."""
    joined = sales.join(user_attributes(latest_users, as_of), F.col("user_id") == F.col("_uid"), "left")
    return joined.select(*ENRICHED_COLUMNS)


def keyword_match(keyword: str) -> Column:
    """Every white-space separated term is a case-insensitive substring of sku_name."""
    name = F.lower(F.col("sku_name"))
    cond = F.lit(True)
    for term in keyword.split():
        cond = cond & F.coalesce(F.instr(name, F.lower(F.lit(term))) > 0, F.lit(False))
    return cond


def sale_search(enriched: DataFrame, day: str | _dt.date, keyword: str) -> DataFrame:
    """One day's sales whose product name contains every term of the keyword."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return enriched.where((F.col("dt") == F.lit(d)) & keyword_match(keyword)).select(*SEARCH_COLUMNS)


PAGE_ORDER = ["create_time", "order_detail_id"]


def sale_page(matches: DataFrame, page: int, size: int, total: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of the matches by (create_time, order_detail_id).

    The sort is a top-k of ``page * size`` rows (partial top-k per partition, then
    a merge), and positions are numbered only within that bounded result.
    ``total`` is the match count, computed by the caller with one aggregate.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    top = matches.orderBy(*PAGE_ORDER).limit(page * size)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*PAGE_ORDER)).cast("bigint"))
    return numbered.where(F.col("pos") > (page - 1) * size).select(
        "pos", "order_detail_id", "create_time", "sku_name", "sku_price", F.lit(total).cast("bigint").alias("total")
    )


def sale_preview(sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sales with the smallest line id (a top-k, not a full sort)."""
    return sales.orderBy("order_detail_id").limit(n)


def _shares(grouped: DataFrame, label: str) -> DataFrame:
    """Add pct = 100 * lines / all lines over an already aggregated (few-row) frame."""
    total = F.sum("lines").over(Window.partitionBy())
    return grouped.select(label, "lines", (F.lit(100.0) * F.col("lines") / total).alias("pct"))


def sale_gender_share(matches: DataFrame) -> DataFrame:
    """Sale lines per buyer gender ('unknown' for null) and their share in percent."""
    grouped = matches.groupBy(F.coalesce("user_gender", F.lit("unknown")).alias("gender")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _shares(grouped, "gender")


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 20, F.lit("<20"))
        .when(age < 30, F.lit("20-29"))
        .otherwise(F.lit(">=30"))
    )


def sale_age_share(matches: DataFrame) -> DataFrame:
    """Sale lines per age band and their share in percent."""
    grouped = matches.groupBy(age_band(F.col("user_age")).alias("band")).agg(F.count(F.lit(1)).alias("lines"))
    return _shares(grouped, "band")


def sku_daily_sales(sales: DataFrame) -> DataFrame:
    """Sale lines and line revenue per product and day."""
    return sales.groupBy("dt", "sku_id").agg(
        F.max("sku_name").alias("sku_name"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(money_sum("sku_price"), F.lit(0.0)).alias("revenue"),
    ).select("dt", "sku_id", "sku_name", "lines", "revenue")
