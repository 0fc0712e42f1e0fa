"""Queries about products: hot items, baskets, categories and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import products
from shopflow.plans import inputs
from shopflow.plans.changes import PARSE_ORDER_DETAIL_SQL, PARSE_ORDER_SQL
from shopflow.plans.intake import PARSE_EVENT_SQL
from shopflow.plans.sales import SALE_INTERVAL_JOIN_SQL, SALE_USER_ENRICH_SQL, enriched_sales, sale_interval_join
from shopflow.sources.tables import read_table


def hot_items(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten items that most devices showed interest in, for each hour."""
    return products.hot_items(inputs.events(spark, root), top)


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together in one order, for recommendations."""
    return products.basket_pairs(inputs.details(spark, root))


def category_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales at each of the three category levels."""
    return products.category_daily_sales(sale_interval_join(spark, root), read_table(spark, root, "sku_categories"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales for every combination of day, province, top category, buyer's gender and level."""
    return products.sales_cube(enriched_sales(spark, root), inputs.orders(spark, root), read_table(spark, root, "sku_categories"))


HOT_ITEMS_SQL = f"""
WITH i AS (SELECT log_date, log_hour, itemid, count(DISTINCT mid) AS devices, count(*) AS events
  FROM ({PARSE_EVENT_SQL}) WHERE mid IS NOT NULL AND itemid IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, log_hour ORDER BY devices DESC, events DESC, itemid) AS pos
  FROM i) WHERE pos <= 10
"""

BASKET_PAIRS_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, sku_id FROM ({PARSE_ORDER_DETAIL_SQL}) WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_both
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders_both, x.n AS orders_a, y.n AS orders_b,
  orders_both * (SELECT count(DISTINCT order_id) FROM i)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN n x ON x.sku_id = sku_a JOIN n y ON y.sku_id = sku_b
"""

CATEGORY_DAILY_SALES_SQL = " UNION ALL ".join(
    f"""
SELECT s.dt, {n} AS level, c.category{n}_id AS category_id, max(c.category{n}_name) AS category_name, count(*) AS lines,
  count(DISTINCT s.order_id) AS orders, coalesce(CAST(sum(CAST(s.sku_price AS DECIMAL(30, 8))) AS DOUBLE), 0) AS revenue
FROM ({SALE_INTERVAL_JOIN_SQL}) s LEFT JOIN sku_categories c ON CAST(c.sku_id AS VARCHAR) = s.sku_id GROUP BY 1, 2, 3
"""
    for n in (1, 2, 3)
)

SALES_CUBE_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in products.CUBE_DIMENSIONS)}) AS dims,
  {", ".join(products.CUBE_DIMENSIONS)}, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
  coalesce(CAST(sum(CAST(sku_price AS DECIMAL(30, 8))) AS DOUBLE), 0) AS revenue
FROM (SELECT s.*, o.province_id, c.category1_id FROM ({SALE_USER_ENRICH_SQL}) s JOIN ({PARSE_ORDER_SQL}) o ON o.id = s.order_id
  LEFT JOIN sku_categories c ON CAST(c.sku_id AS VARCHAR) = s.sku_id)
GROUP BY CUBE ({", ".join(products.CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""
