"""What sells and what draws attention: items per hour, products bought together, categories, the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import money_sum

# Products of one order that are paired in one task at most, on each side.
PAIR_BLOCK = 1000
CUBE_DIMENSIONS = ["dt", "province_id", "category1_id", "user_gender", "user_level"]


def hot_items(events: DataFrame, top: int = 10) -> DataFrame:
    """The items that most devices showed interest in, for each hour.

    Rows are first summed per device, so an item that everybody looks at is counted in many
    tasks.  Ties go to the item with more events, then to the smaller id.
    """
    known = events.where(F.col("mid").isNotNull() & F.col("itemid").isNotNull())
    hour = ["log_date", "log_hour"]
    items = known.groupBy(*hour, "itemid", "mid").agg(F.count("*").alias("n")).groupBy(*hour, "itemid").agg(
        F.count("*").alias("devices"), F.sum("n").alias("events")
    )
    order = Window.partitionBy(*hour).orderBy(F.desc("devices"), F.desc("events"), "itemid")
    ranked = items.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= top)
    return ranked.select(*hour, "pos", "itemid", "devices", "events")


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    The products of a very large order are dealt into blocks, and each block meets the whole
    order in a task of its own.
    """
    items = lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / PAIR_BLOCK).cast("int").alias("blocks"))
    sized = items.join(sizes, "order_id")
    left = sized.select("order_id", F.col("sku_id").alias("sku_a"), F.pmod(F.hash("sku_id"), "blocks").alias("block"))
    right = sized.select("order_id", F.col("sku_id").alias("sku_b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    both = left.join(right, ["order_id", "block"]).where(F.col("sku_a") < F.col("sku_b"))
    pairs = both.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both"))
    single = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    counted = pairs.join(single.toDF("sku_a", "orders_a"), "sku_a").join(single.toDF("sku_b", "orders_b"), "sku_b")
    total = F.lit(float(sizes.count()))
    lift = F.col("orders_both") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def with_categories(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales with the categories of their product, null for products that the dimension lacks."""
    known = categories.withColumn("sku_id", F.col("sku_id").cast("string"))
    return sales.join(known, "sku_id", "left")


def category_daily_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sale lines, orders and revenue per day and category, at each of the three levels."""
    levels = F.array(*[
        F.struct(F.lit(n).alias("level"), F.col(f"category{n}_id").alias("category_id"), F.col(f"category{n}_name").alias("name"))
        for n in (1, 2, 3)
    ])
    rows = with_categories(sales, categories).select("dt", "order_id", "sku_price", F.inline(levels))
    return rows.groupBy("dt", "level", "category_id").agg(
        F.max("name").alias("category_name"), F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(money_sum("sku_price"), F.lit(0.0)).alias("revenue"),
    )


def sales_cube(sales: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales for every combination of values of every subset of the dimensions.

    Lines are first summed per combination, order and buyer, and only those sums are
    repeated for the 32 subsets.  ``dims`` names the subset, so that an unknown value and a
    dimension left out stay apart.
    """
    placed = with_categories(sales, categories).join(orders.select(F.col("id").alias("order_id"), "province_id"), "order_id")
    exact = F.col("sku_price").cast("decimal(38,8)")
    finest = placed.groupBy(*CUBE_DIMENSIONS, "order_id", "user_id").agg(F.count("*").alias("n"), F.sum(exact).alias("amount"))
    left_out = [F.grouping(c) for c in CUBE_DIMENSIONS]
    names = F.concat_ws(",", *[F.when(out == 0, F.lit(c)) for out, c in zip(left_out, CUBE_DIMENSIONS)])
    cube = finest.cube(*CUBE_DIMENSIONS).agg(
        names.alias("dims"), F.sum("n").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    # Without sales the empty subset would still give a row.
    return cube.where("lines > 0").select("dims", *CUBE_DIMENSIONS, "lines", "orders", "buyers", "revenue")
