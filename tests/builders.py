"""Small hand-built inputs in the shape of the feed tables.

All values are made up for the tests.  Times are seconds after 2024-01-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import DB_CHANGES, LOG_FEED

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EPOCH_MS = 1704067200000


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (log_offset, body dict or raw text, received seconds[, arrival lag seconds])."""
    out = []
    for r in rows:
        offset, body, received = r[0], r[1], r[2]
        lag = r[3] if len(r) > 3 else 0.5
        text = body if isinstance(body, str) else json.dumps(body, separators=(",", ":"))
        out.append((offset, 0, text, at(received), at(received + lag)))
    return spark.createDataFrame(out, LOG_FEED)


def startup(mid, uid="u1", **extra) -> dict:
    return {"type": "startup", "mid": mid, "uid": uid, "os": "ios", "appid": "shop", "area": "north",
            "ch": "store", "vs": "1.0", **extra}


def event(mid, uid, evid, itemid=1, **extra) -> dict:
    return {"type": "event", "mid": mid, "uid": uid, "os": "ios", "appid": "shop", "area": "north",
            "evid": evid, "pgid": 1, "npgid": 2, "itemid": itemid, **extra}


def entry(change_id, table, event_type, after_rows, arrival_s=0.0, database="shopdb", entry_type="ROWDATA"):
    """One change entry; after_rows is a list of dicts (column -> text or None)."""
    rows = [{"before": [], "after": [{"name": k, "value": v} for k, v in r.items()]} for r in after_rows]
    return (change_id, database, table, entry_type, event_type, rows, at(arrival_s - 1), at(arrival_s))


def changes(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    return spark.createDataFrame(entries, DB_CHANGES)


def order(oid, user="u1", amount="10.00", created="2024-01-15 09:00:00", tel="13900001234", province="1"):
    return {"id": oid, "province_id": province, "consignee_tel": tel, "order_status": "1001", "payment_way": "1",
            "user_id": user, "total_amount": amount, "create_time": created}


def line(lid, oid, name="red widget", price="5.00", num="1"):
    return {"id": lid, "order_id": oid, "sku_name": name, "sku_id": "s" + lid, "order_price": price,
            "img_url": None, "sku_num": num}
