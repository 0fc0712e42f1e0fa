"""Queries over the sale table: joins, enrichment, search and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import cdc, sales
from shopflow.plans import changes, inputs
from shopflow.schemas import SALE
from shopflow.sources import store
from shopflow.sources.workspace import new_run_dir

AS_OF = inputs.REPORT_DATE


def order_detail_outer(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines paired on order id, unmatched sides kept."""
    return sales.order_detail_outer(inputs.orders(spark, root), inputs.details(spark, root))


def sale_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined to orders arriving within one hour of them."""
    return sales.sale_interval_join(inputs.orders(spark, root), inputs.details(spark, root))


def enriched_sales(spark: SparkSession, root: str, as_of: str = AS_OF, bounded: bool = True) -> DataFrame:
    """Sales with the latest known buyer attributes."""
    bound = sales.ONE_HOUR if bounded else None
    joined = sales.sale_interval_join(inputs.orders(spark, root), inputs.details(spark, root), bound, bound)
    return sales.sale_user_enrich(joined, cdc.user_latest(inputs.users(spark, root)), as_of)


def sale_user_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Sales with buyer gender, level and age."""
    return enriched_sales(spark, root)


def _matches(spark: SparkSession, root: str, day: str, keyword: str) -> DataFrame:
    return sales.sale_search(enriched_sales(spark, root), day, keyword)


def sale_search(spark: SparkSession, root: str, day: str = inputs.REPORT_DATE, keyword: str = inputs.SEARCH_KEYWORD) -> DataFrame:
    """One day's sales matching every keyword term."""
    return _matches(spark, root, day, keyword)


def sale_page(
    spark: SparkSession, root: str, day: str = inputs.REPORT_DATE, keyword: str = inputs.SEARCH_KEYWORD,
    page: int = 2, size: int = 20,
) -> DataFrame:
    """One page of the search result, with the total number of matches."""
    matches = _matches(spark, root, day, keyword)
    return sales.sale_page(matches, page, size, matches.count())


def sale_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first hundred sales by line id."""
    return sales.sale_preview(sale_interval_join(spark, root))


def sale_gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Gender split of the search result."""
    return sales.sale_gender_share(_matches(spark, root, inputs.REPORT_DATE, inputs.SEARCH_KEYWORD))


def sale_age_share(spark: SparkSession, root: str) -> DataFrame:
    """Age-band split of the search result."""
    return sales.sale_age_share(_matches(spark, root, inputs.REPORT_DATE, inputs.SEARCH_KEYWORD))


def sku_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per product and day."""
    return sales.sku_daily_sales(sale_interval_join(spark, root))


def unmatched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that form no sale, with the reason."""
    return sales.unmatched_order_lines(inputs.orders(spark, root), inputs.details(spark, root))


def sale_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the sale table with no arrival bound, replacing its dt partitions."""
    path = new_run_dir(spark, "sale_backfill") + "/sales"
    store.replace_partitions(enriched_sales(spark, root, bounded=False), path, ["dt"])
    return store.read_keyed(spark, path, SALE).select(*sales.ENRICHED_COLUMNS)


# Reference SQL (DuckDB): lines joined to orders arriving within one hour either way.
SALE_INTERVAL_JOIN_SQL = (
    "WITH o AS (" + changes.PARSE_ORDER_SQL + "), d AS (" + changes.PARSE_ORDER_DETAIL_SQL + ") "
    "SELECT d.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, d.sku_id, "
    "d.sku_name, d.order_price AS sku_price, o.create_date AS dt "
    "FROM d JOIN o ON d.order_id = o.id "
    "AND d.arrival_ts BETWEEN o.arrival_ts - INTERVAL 3600 SECOND AND o.arrival_ts + INTERVAL 3600 SECOND"
)

# Reference SQL: lines that form no sale, with the reason and arrival gap.
UNMATCHED_ORDER_LINES_SQL = (
    "WITH o AS (" + changes.PARSE_ORDER_SQL + "), d AS (" + changes.PARSE_ORDER_DETAIL_SQL + ") "
    "SELECT d.id AS order_detail_id, d.order_id, "
    "CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'outside_window' END AS reason, "
    "CASE WHEN o.id IS NOT NULL THEN CAST(trunc((epoch_us(d.arrival_ts) - epoch_us(o.arrival_ts)) / 1000000) AS BIGINT) END AS gap_s "
    "FROM d LEFT JOIN o ON d.order_id = o.id "
    "WHERE o.id IS NULL OR NOT (d.arrival_ts BETWEEN o.arrival_ts - INTERVAL 3600 SECOND AND o.arrival_ts + INTERVAL 3600 SECOND)"
)

# Reference SQL: sales with buyer attributes as of 2024-01-15.
SALE_USER_ENRICH_SQL = (
    "WITH s AS (" + SALE_INTERVAL_JOIN_SQL + "), u AS (" + changes.USER_LATEST_SQL + ") "
    "SELECT s.*, nullif(u.gender, '') AS user_gender, u.user_level, "
    "CAST(floor(date_diff('day', u.birthday, DATE '2024-01-15') / 365) AS INTEGER) AS user_age "
    "FROM s LEFT JOIN u ON s.user_id = u.id"
)

# Reference SQL: one day's enriched sales whose name holds the keyword 'widget'.
SALE_SEARCH_SQL = (
    "WITH e AS (" + SALE_USER_ENRICH_SQL + ") "
    "SELECT order_detail_id, order_id, create_time, user_id, sku_id, sku_name, sku_price, dt, user_gender, "
    "user_level, user_age FROM e WHERE dt = DATE '2024-01-15' AND contains(lower(sku_name), 'widget')"
)

# Reference SQL: gender split of the search result.
SALE_GENDER_SHARE_SQL = (
    "WITH m AS (" + SALE_SEARCH_SQL + ") "
    "SELECT coalesce(user_gender, 'unknown') AS gender, count(*) AS lines, "
    "100.0 * count(*) / sum(count(*)) OVER () AS pct FROM m GROUP BY 1"
)

# Reference SQL: age-band split of the search result.
SALE_AGE_SHARE_SQL = (
    "WITH m AS (" + SALE_SEARCH_SQL + ") "
    "SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29' "
    "ELSE '>=30' END AS band, count(*) AS lines, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM m GROUP BY 1"
)

# Reference SQL: sale lines and revenue per product and day.
SKU_DAILY_SALES_SQL = (
    "WITH s AS (" + SALE_INTERVAL_JOIN_SQL + ") "
    "SELECT dt, sku_id, max(sku_name) AS sku_name, count(*) AS lines, "
    "coalesce(CAST(sum(CAST(sku_price AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS revenue FROM s GROUP BY dt, sku_id"
)

# Reference SQL: orders and lines paired on order id, both sides kept.
ORDER_DETAIL_OUTER_SQL = (
    "WITH o AS (" + changes.PARSE_ORDER_SQL + "), d AS (" + changes.PARSE_ORDER_DETAIL_SQL + ") "
    "SELECT coalesce(o.id, d.order_id) AS order_id, d.id AS order_detail_id, o.id IS NOT NULL AS has_order, "
    "d.id IS NOT NULL AS has_line FROM o FULL OUTER JOIN d ON d.order_id = o.id"
)

# Reference SQL: the sale table rebuilt without an arrival bound.
SALE_BACKFILL_SQL = SALE_USER_ENRICH_SQL.replace(
    "AND d.arrival_ts BETWEEN o.arrival_ts - INTERVAL 3600 SECOND AND o.arrival_ts + INTERVAL 3600 SECOND", ""
)

# Reference SQL: the second page of 20 search matches, with the total.
SALE_PAGE_SQL = (
    "WITH m AS (" + SALE_SEARCH_SQL + "), n AS (SELECT *, row_number() OVER (ORDER BY create_time, order_detail_id) "
    "AS pos, count(*) OVER () AS total FROM m) "
    "SELECT pos, order_detail_id, create_time, sku_name, sku_price, total FROM n WHERE pos BETWEEN 21 AND 40"
)

# Reference SQL: the first hundred sales by line id.
SALE_PREVIEW_SQL = "SELECT * FROM (" + SALE_INTERVAL_JOIN_SQL + ") ORDER BY order_detail_id LIMIT 100"
