"""What became of every message of the log feed and the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import utc_date
from shopflow.operators import cdc, intake, sales

USED, REPEAT, LATE, NO_DEVICE, REJECT = "used", "repeat", "late", "no_device", "reject"
# How long after its receive time a log may arrive and still count.
LATENESS = {"startup": "24 hours", "event": "10 seconds"}


def judged_logs(feed: DataFrame) -> DataFrame:
    """Each log with its topic, the day it was received, its outcome and its text."""
    parsed = intake.parse_logs(feed)
    late = F.lit(False)
    for topic, limit in LATENESS.items():
        late = late | ((F.col("topic") == topic) & (F.col("arrival_ts") > F.col("received_at") + F.expr(f"INTERVAL {limit}")))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.expr("try_variant_get(doc, '$.mid', 'string')").isNull(), NO_DEVICE)
        .when(late, LATE)
        .otherwise(USED)
    )
    return parsed.select(F.coalesce("topic", F.lit(REJECT)).alias("topic"), _day("received_at"), outcome.alias("outcome"),
                         F.col("body").alias("value"), "arrival_ts")


def change_ledger(changes: DataFrame) -> DataFrame:
    """Each change message with what decides its outcome, and a number of its own."""
    sent = cdc.flatten(cdc.route(cdc.row_filter(changes)), keep=("executed_at",))
    fields = F.col("fields")
    reason = F.when(F.col("topic") == "order_info", cdc.order_fault(fields["total_amount"], fields["create_time"]))
    return sent.select("topic", _day("executed_at"), fields["id"].alias("id"), fields["order_id"].alias("order_id"), "arrival_ts",
                       "change_id", "row_no", reason.alias("reason"), "value", F.monotonically_increasing_id().alias("entry"))


def judged_changes(ledger: DataFrame) -> DataFrame:
    """The outcome of each change message, given all that have arrived.

    The first valid copy of each order and line counts, and a line needs an order within an
    hour.  The copy that counts is found again by its number, so copies without an id, however
    many, never meet in one task.
    """
    number = ["batch", "entry"]
    valid = ledger.where(F.col("topic").isin("order_info", "order_detail") & F.col("reason").isNull())
    place = F.struct("arrival_ts", "change_id", "row_no", *number)
    first = valid.groupBy("topic", "id").agg(F.min_by(F.struct("order_id", "arrival_ts", *number), place).alias("f")).select("topic", "id", "f.*")
    orders = first.where(F.col("topic") == "order_info").select(*number, F.col("id").alias("o_id"), F.col("arrival_ts").alias("o_arrival"))
    lines = first.where(F.col("topic") == "order_detail").select(*number, F.col("order_id").alias("d_order_id"), F.col("arrival_ts").alias("d_arrival"))
    matched = lines.join(orders.drop(*number), F.col("d_order_id") == F.col("o_id"), "left").select(
        *number, F.when(F.col("o_id").isNull(), "no_order").when(~sales.arrival_window(sales.ONE_HOUR, sales.ONE_HOUR), "outside_window").otherwise(USED).alias("found")
    )
    counted = orders.select(*number, F.lit(USED).alias("found")).union(matched)
    outcome = F.coalesce("reason", "found", F.when(F.col("topic") == "user_info", USED).otherwise(REPEAT))
    return ledger.join(counted, number, "left").select("topic", "day", outcome.alias("outcome"), "value", "arrival_ts")


def _day(time: str) -> Column:
    return utc_date(F.unix_millis(time)).alias("day")
