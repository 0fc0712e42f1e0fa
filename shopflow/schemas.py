"""Schemas of the input tables and of the tables the jobs maintain."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


NAME_VALUE = ArrayType(StructType(_strings("name", "value")))

LOG_FEED = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("partition_no", IntegerType()),
        StructField("body", StringType()),
        StructField("received_at", TimestampType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

DB_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("database", StringType()),
        StructField("table_name", StringType()),
        StructField("entry_type", StringType()),
        StructField("event_type", StringType()),
        StructField(
            "rows",
            ArrayType(StructType([StructField("before", NAME_VALUE), StructField("after", NAME_VALUE)])),
        ),
        StructField("executed_at", TimestampType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

PROVINCES = StructType(
    [StructField("province_id", LongType())] + _strings("name", "region_id", "area_code", "iso_code")
)

ORDERED_USERS = StructType(
    _strings("user_id", "if_first_order", "first_order_id") + [StructField("updated_at", TimestampType())]
)

# One row per device and day: that day's first startup.
DAU = StructType(
    _strings("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
    + [StructField("log_date", DateType()), StructField("log_hour", StringType()), StructField("ts", LongType())]
)
DAU_COLUMNS = [f.name for f in DAU.fields]

INPUT_TABLES = {
    "log_feed": LOG_FEED,
    "db_changes": DB_CHANGES,
    "provinces": PROVINCES,
    "ordered_users": ORDERED_USERS,
    "dau_stored": DAU,
}

# The all-text columns of an order row image.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

ORDER_TABLE = StructType(
    _strings("id", "user_id", "province_id", "order_status", "consignee_tel")
    + [StructField("total_amount", DoubleType())]
    + _strings("create_time")
    + [StructField("create_date", DateType())]
    + _strings("create_hour", "if_first_order")
    + [StructField("arrival_ts", TimestampType())]
)

USER_STATE = StructType(
    _strings("user_id", "if_first_order", "first_order_id")
    + [StructField("updated_at", TimestampType()), StructField("bucket", IntegerType())]
)

ALERT = StructType(
    _strings("alert_id", "mid")
    + [
        StructField("uids", ArrayType(StringType())),
        StructField("item_ids", ArrayType(StringType())),
        StructField("events", ArrayType(StringType())),
        StructField("ts", LongType()),
        StructField("alert_day", StringType()),
    ]
)

SALE = StructType(
    _strings("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name")
    + [StructField("sku_price", DoubleType()), StructField("dt", DateType())]
    + _strings("user_gender", "user_level")
    + [StructField("user_age", IntegerType())]
)

USER_TABLE = StructType(
    _strings("id", "login_name", "user_level")
    + [StructField("birthday", DateType())]
    + _strings("gender")
    + [StructField("change_id", LongType()), StructField("row_no", IntegerType()), StructField("bucket", IntegerType())]
)

HOURLY_REPORT = StructType(
    [
        StructField("metric", StringType()),
        StructField("day", DateType()),
        StructField("hour", StringType()),
        StructField("value", DoubleType()),
        StructField("yesterday_value", DoubleType()),
    ]
)


def columns(**types: DataType) -> StructType:
    """A schema from column names and types."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


_TEXT, _LONG, _INT, _DATE, _TIME = StringType(), LongType(), IntegerType(), DateType(), TimestampType()

# The newest change of every row of a copied source table.
COPIED_ROW = columns(table_name=_TEXT, id=_TEXT, row_values=MapType(_TEXT, _TEXT), change_id=_LONG, row_no=_INT,
                     deleted=BooleanType(), bucket=_INT)

PROFILE_CHANGE = columns(id=_TEXT, change_id=_LONG, row_no=_INT, login_name=_TEXT, user_level=_TEXT, birthday=_DATE,
                         gender=_TEXT, executed_at=_TIME, deleted=BooleanType(), bucket=_INT)

PROFILE_VERSION = columns(id=_TEXT, version=_INT, login_name=_TEXT, user_level=_TEXT, birthday=_DATE, gender=_TEXT,
                          valid_from=_TIME, valid_to=_TIME, bucket=_INT)

# ``known`` places the stored copy of an order among its copies; null while only payments have come.
ORDER_TIMES = columns(id=_TEXT, kept=columns(user_id=_TEXT, expires_ms=_LONG),
                      known=columns(arrival_ts=_TIME, change_id=_LONG, row_no=_INT), paid_ms=_LONG, bucket=_INT)

VISIT = columns(mid=_TEXT, start_ms=_LONG, end_ms=_LONG, logs=_LONG, uids=ArrayType(_TEXT), pgids=ArrayType(_TEXT), day=_DATE)

# Orders and alerts that the hold job remembers, the same by account, and the orders on hold.
_SOURCE = columns(kind=_TEXT, id=_TEXT)
HOLD_SOURCE = columns(source=_SOURCE, rank=columns(first=_LONG, second=_LONG, third=_INT), uids=ArrayType(_TEXT), mid=_TEXT,
                      total_amount=DoubleType(), ms=_LONG, bucket=_INT)
HOLD_BUYER = columns(source=_SOURCE, uid=_TEXT, mid=_TEXT, total_amount=DoubleType(), ms=_LONG, bucket=_INT)
HELD_ORDER = columns(id=_TEXT, user_id=_TEXT, total_amount=DoubleType(), alerts=_LONG, devices=_LONG, last_alert_id=_TEXT, bucket=_INT)

# Orders and lines that the sale job remembers: the first copy to arrive of each.
SALE_SIDE = columns(
    kind=_TEXT, id=_TEXT, order_id=_TEXT, arrival_ts=_TIME, change_id=_LONG, row_no=_INT,
    placed=columns(user_id=_TEXT, order_status=_TEXT, create_time=_TEXT, create_date=_DATE),
    line=columns(sku_id=_TEXT, sku_name=_TEXT, order_price=DoubleType()), bucket=_INT,
)

DAY_REVISION = StructType(
    [
        StructField("day", DateType()),
        StructField("revision", IntegerType()),
        StructField("closed_at", TimestampType()),
        StructField("dau", LongType()),
        StructField("orders", LongType()),
        StructField("order_amount", DoubleType()),
        StructField("close_date", DateType()),
    ]
)
