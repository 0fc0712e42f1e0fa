"""Database change capture: keep the shop's row changes, route them to topics,
flatten each after-image into a message, and bind messages to typed records.

Messages carry both ``value`` (the JSON text that is published) and ``fields``
(the same after-image as a ``map<string,string>``).  Parsers read ``fields`` when
it is there, so a batch pipeline never serialises and re-parses JSON; messages
read back from a topic folder only have ``value`` and are parsed from it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import clean_decimal_text, mask_phone, strict_date, strict_datetime_ok, text_date, text_hour
from shopflow.sources.store import pick_one

SUBSCRIBED_DATABASE = "shopdb"

# Routing rules: (table_name, event_type) -> topic.  Everything else is dropped.
ROUTES = [
    ("order_info", "INSERT", "order_info"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user_info"),
    ("user_info", "UPDATE", "user_info"),
]


def row_filter(changes: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """Row-data entries of the subscribed database that carry at least one row."""
    return changes.where(
        (F.col("database") == database) & (F.col("entry_type") == "ROWDATA") & (F.size("rows") > 0)
    ).withColumn("n_rows", F.size("rows"))


def route(entries: DataFrame) -> DataFrame:
    """Attach the topic of each entry by the rule list; entries matching no rule are dropped."""
    topic: Column | None = None
    for table, event, target in ROUTES:
        cond = (F.col("table_name") == table) & (F.col("event_type") == event)
        topic = F.when(cond, F.lit(target)) if topic is None else topic.when(cond, F.lit(target))
    return entries.withColumn("topic", topic).where(F.col("topic").isNotNull())


def entries_of(changes: DataFrame, topic: str) -> DataFrame:
    """Entries that the rules send to one topic, by plain comparisons that reach the table scan."""
    rules = [(F.col("table_name") == t) & (F.col("event_type") == e) for t, e, target in ROUTES if target == topic]
    return changes.where(functools.reduce(lambda a, b: a | b, rules))


def flatten(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per non-empty after-image: a flat JSON object of column texts.

    Columns of the entry named in ``keep`` go with each of its messages.
    """
    rows = routed.select(
        "change_id", "topic", "arrival_ts", *keep, F.posexplode("rows").alias("pos", "row")
    ).where(F.size("row.after") > 0)
    fields = F.map_from_entries(F.col("row.after"))
    return rows.select(
        "change_id",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "topic",
        F.to_json(fields).alias("value"),
        "arrival_ts",
        fields.alias("fields"),
        *keep,
    )


def row_images(changes: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """Every changed row of the subscribed database, whatever its table or event type.

    ``before`` and ``after`` map column names to texts and are null for an empty image.
    Changes follow each other by (change_id, row_no).
    """

    def image(side: str) -> Column:
        return F.when(F.size(f"row.{side}") > 0, F.map_from_entries(f"row.{side}")).alias(side)

    rows = row_filter(changes, database).select(
        "change_id", "table_name", "event_type", "executed_at", "arrival_ts", F.posexplode("rows").alias("pos", "row")
    )
    return rows.select("change_id", (F.col("pos") + 1).cast("int").alias("row_no"), "table_name", "event_type",
                       "executed_at", "arrival_ts", image("before"), image("after"))


def forward(changes: DataFrame) -> DataFrame:
    """Entries -> published messages: filter, route and flatten in one step."""
    return flatten(route(row_filter(changes)))


def messages(source: DataFrame) -> DataFrame:
    """Messages of the change topics: as they are if read from topics, or made from change entries."""
    return source if "value" in source.columns else forward(source)


def _fields(messages: DataFrame) -> Column:
    if "fields" in messages.columns:
        return F.col("fields")
    return F.from_json("value", "map<string,string>")


def _with_fields(messages: DataFrame, names: list[str]) -> DataFrame:
    m = _fields(messages)
    return messages.select(
        "change_id", "row_no", "arrival_ts", *[m.getItem(n).alias(n) for n in names]
    )


ORDER_COLUMNS = [
    "id", "province_id", "consignee_tel", "order_status", "payment_way", "user_id",
    "total_amount", "create_time", "expire_time",
]


def order_fault(total_amount: Column | str, create_time: Column | str) -> Column:
    """Why an order with these texts is invalid, or null."""
    return F.when(clean_decimal_text(total_amount).isNull(), F.lit("bad_amount")).when(
        ~strict_datetime_ok(create_time), F.lit("bad_create_time")
    )


def order_messages(messages: DataFrame) -> DataFrame:
    """Order messages with their validity: ``reason`` is null for a valid order."""
    orders = _with_fields(messages.where(F.col("topic") == "order_info"), ORDER_COLUMNS)
    return orders.withColumn("amount_text", clean_decimal_text("total_amount")).withColumn(
        "reason", order_fault("total_amount", "create_time")
    )


def order_copies(messages: DataFrame) -> DataFrame:
    """Valid orders, every delivered copy.

    The phone is masked here, once; the amount becomes a double; date and hour
    come from the creation time text.
    """
    valid = order_messages(messages).where(F.col("reason").isNull())
    return valid.select(
        "id",
        "user_id",
        "province_id",
        "order_status",
        "payment_way",
        F.col("consignee_tel").alias("raw_tel"),
        mask_phone("consignee_tel").alias("consignee_tel"),
        F.col("amount_text").cast("double").alias("total_amount"),
        "create_time",
        text_date("create_time").alias("create_date"),
        text_hour("create_time").alias("create_hour"),
        "expire_time",
        "arrival_ts",
        "change_id",
        "row_no",
    )


def parse_order(messages: DataFrame) -> DataFrame:
    """Valid orders, one per id (earliest arrival, then lowest change_id and row_no)."""
    return pick_one(order_copies(messages), ["id"], [F.col("arrival_ts"), F.col("change_id"), F.col("row_no")])


ORDER_OUTPUT = [
    "id", "user_id", "province_id", "order_status", "payment_way", "consignee_tel",
    "total_amount", "create_time", "create_date", "create_hour", "arrival_ts", "change_id",
]


def order_rejects(messages: DataFrame) -> DataFrame:
    """Invalid order messages, every copy, with 'bad_amount' or 'bad_create_time'."""
    return (
        order_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("change_id", "row_no", F.col("id").alias("order_id"), "reason")
    )


DETAIL_COLUMNS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]


def order_detail_rows(messages: DataFrame) -> DataFrame:
    """Typed order lines, one per message (streams deduplicate them by watermark)."""
    lines = _with_fields(messages.where(F.col("topic") == "order_detail"), DETAIL_COLUMNS)
    return lines.select(
        "id",
        "order_id",
        "sku_name",
        "sku_id",
        clean_decimal_text("order_price").cast("double").alias("order_price"),
        "img_url",
        F.expr("try_cast(regexp_replace(sku_num, '^\\\\s+|\\\\s+$', '') as int)").alias("sku_num"),
        "arrival_ts",
        "change_id",
        "row_no",
    )


def parse_order_detail(messages: DataFrame) -> DataFrame:
    """Order lines, one per line id (earliest arrival, then lowest change_id and row_no)."""
    typed = order_detail_rows(messages)
    return pick_one(typed, ["id"], [F.col("arrival_ts"), F.col("change_id"), F.col("row_no")])


USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]


def parse_user(messages: DataFrame) -> DataFrame:
    """User records, one per message; birthday is null unless a real yyyy-MM-dd date."""
    users = _with_fields(messages.where(F.col("topic") == "user_info"), USER_COLUMNS)
    return users.select(
        "change_id",
        "row_no",
        "id",
        "login_name",
        "user_level",
        strict_date("birthday").alias("birthday"),
        "gender",
        "arrival_ts",
    )


def user_latest(users: DataFrame) -> DataFrame:
    """Current state per user id: the message with the highest (change_id, row_no)."""
    keyed = users.where(F.col("id").isNotNull()).select(
        "id", "login_name", "user_level", "birthday", "gender", "change_id", "row_no"
    )
    latest = pick_one(keyed, ["id"], [-F.col("change_id"), -F.col("row_no")])
    return latest.select("id", "login_name", "user_level", "birthday", "gender", "change_id")


PAYMENT_COLUMNS = ["id", "order_id", "total_amount", "payment_time"]


def payments(changes: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """Payment rows from ``payment_info`` inserts, one per payment id (earliest arrival).

    Payments are not published to a topic; they are read from the same entries.
    """
    entries = row_filter(changes, database).where(
        (F.col("table_name") == "payment_info") & (F.col("event_type") == "INSERT")
    )
    rows = entries.select("change_id", "arrival_ts", F.posexplode("rows").alias("pos", "row")).where(
        F.size("row.after") > 0
    )
    fields = F.map_from_entries(F.col("row.after"))
    typed = rows.select(
        fields.getItem("id").alias("id"),
        fields.getItem("order_id").alias("order_id"),
        clean_decimal_text(fields.getItem("total_amount")).cast("double").alias("amount"),
        F.when(strict_datetime_ok(fields.getItem("payment_time")), fields.getItem("payment_time")).alias("payment_time"),
        "arrival_ts",
        "change_id",
        (F.col("pos") + 1).alias("row_no"),
    )
    return pick_one(typed.where(F.col("id").isNotNull()), ["id"], [F.col("arrival_ts"), F.col("change_id"), F.col("row_no")])
