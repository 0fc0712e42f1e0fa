"""Orders: first-order flags, the stored first-order state, and order-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import money_sum

STATE_BUCKETS = 64


def first_order_flag(orders: DataFrame) -> DataFrame:
    """'1' for each user's earliest order by (create_time, id), '0' for the rest and for null users.

    The earliest order per user is found with a partial aggregate, then matched
    back on (user_id, id): the join is keyed on the order id too, so one account
    placing a large share of all orders does not land in a single task.
    """
    firsts = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("create_time", "id")).alias("first"))
        .select("user_id", F.col("first.id").alias("id"), F.lit("1").alias("_flag"))
    )
    flagged = orders.join(firsts, ["user_id", "id"], "left")
    return flagged.withColumn("if_first_order", F.coalesce(F.col("_flag"), F.lit("0"))).drop("_flag")


def known_buyers(state: DataFrame) -> DataFrame:
    """Users whose first order is already recorded in the state table."""
    return state.where(F.col("if_first_order") == "1").select(
        "user_id", F.col("first_order_id").alias("_first_order_id"), F.lit(True).alias("_known")
    ).dropDuplicates(["user_id"])


def user_state_lookup(flagged: DataFrame, state: DataFrame) -> DataFrame:
    """Known buyers' orders cannot be first, except the recorded first order itself."""
    joined = flagged.join(known_buyers(state), "user_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    flag = (
        F.when(known & (F.col("id") == F.col("_first_order_id")), F.lit("1"))
        .when(known, F.lit("0"))
        .otherwise(F.col("if_first_order"))
    )
    return joined.withColumn("known", known).withColumn("if_first_order", flag).drop("_known", "_first_order_id")


def state_bucket(user_id):
    """Hash bucket of a user id; the state table is partitioned by it so a batch reads few files."""
    return F.pmod(F.xxhash64(user_id), F.lit(STATE_BUCKETS)).cast("int")


def new_state_rows(looked_up: DataFrame) -> DataFrame:
    """One write-once state row per user with a first order."""
    return looked_up.where((F.col("if_first_order") == "1") & F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit("1").alias("if_first_order"),
        F.col("id").alias("first_order_id"),
        F.current_timestamp().alias("updated_at"),
        state_bucket(F.col("user_id")).alias("bucket"),
    )


def first_order_daily(looked_up: DataFrame) -> DataFrame:
    """Per creation day and province: orders, first orders and the first orders' amount."""
    first = F.col("if_first_order") == "1"
    return looked_up.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(first).alias("first_orders"),
        F.coalesce(money_sum(F.when(first, F.col("total_amount"))), F.lit(0.0)).alias("first_amount"),
    )


def province_sales(day_orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and amount per province id text, named from the province dimension."""
    per_province = day_orders.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("amount")
    )
    names = provinces.select(F.col("province_id").alias("_pid"), "name")
    joined = per_province.join(names, F.expr("try_cast(province_id as bigint)") == F.col("_pid"), "left")
    return joined.select("province_id", "name", "orders", "amount")


def order_payment_daily(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per creation day: orders, paid orders, paid amount, pay rate and mean minutes to pay.

    Payments are first reduced to one row per order (earliest payment time, exact
    total), then joined to the orders on id, so a popular day is not a join key.
    """
    per_order = payments.groupBy("order_id").agg(
        F.min("payment_time").alias("paid_at"), money_sum("amount").alias("paid_amount")
    )
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "left")
    paid = F.col("order_id").isNotNull()
    minutes = (
        F.unix_timestamp(F.to_timestamp("paid_at", "yyyy-MM-dd HH:mm:ss"))
        - F.unix_timestamp(F.to_timestamp("create_time", "yyyy-MM-dd HH:mm:ss"))
    ) / 60.0
    daily = joined.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.coalesce(money_sum(F.when(paid, F.col("paid_amount"))), F.lit(0.0)).alias("paid_amount"),
        F.avg(F.when(paid, minutes)).alias("avg_minutes_to_pay"),
    )
    return daily.select(
        "create_date", "orders", "paid_orders", "paid_amount",
        (F.col("paid_orders") / F.col("orders")).alias("pay_rate"), "avg_minutes_to_pay",
    )
