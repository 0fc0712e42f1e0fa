import json

from shopflow.operators import cdc
from tests.builders import changes, entry, line, order


def test_filter_route_flatten_counts(spark):
    entries = [
        entry(1, "order_info", "INSERT", [order("o1"), order("o2")]),
        entry(2, "order_info", "UPDATE", [order("o1")]),
        entry(3, "user_info", "UPDATE", [{"id": "u1", "user_level": "2"}]),
        entry(4, "user_info", "DELETE", [{"id": "u2"}]),
        entry(5, "", None, [], entry_type="TRANSACTIONEND"),
        entry(6, "order_info", "INSERT", [order("o9")], database="opsdb"),
        entry(7, "order_detail", "INSERT", []),
    ]
    out = cdc.forward(changes(spark, entries)).collect()
    assert sorted((r["change_id"], r["row_no"], r["topic"]) for r in out) == [
        (1, 1, "order_info"), (1, 2, "order_info"), (3, 1, "user_info"),
    ]
    first = json.loads(next(r["value"] for r in out if r["change_id"] == 1 and r["row_no"] == 1))
    assert first["id"] == "o1" and first["total_amount"] == "10.00"


def test_null_values_are_json_null(spark):
    out = cdc.forward(changes(spark, [entry(1, "order_detail", "INSERT", [line("l1", "o1")])])).first()
    assert json.loads(out["value"])["img_url"] is None


def test_parse_order_validity_mask_and_earliest_copy(spark):
    entries = [
        entry(1, "order_info", "INSERT", [order("o1", amount=" 12.5 "), order("o2", amount="abc")], arrival_s=10),
        entry(2, "order_info", "INSERT", [order("o3", created="2024-01-15"), order("o4", amount="")], arrival_s=11),
        entry(3, "order_info", "INSERT", [order("o1", amount="12.5", tel="1234")], arrival_s=20),
        entry(4, "order_info", "INSERT", [order("o5", created="2024/01/15 09:00:00", tel=None)], arrival_s=21),
    ]
    messages = cdc.forward(changes(spark, entries))
    parsed = {r["id"]: r for r in cdc.parse_order(messages).collect()}
    assert set(parsed) == {"o1"}
    assert parsed["o1"]["total_amount"] == 12.5 and parsed["o1"]["change_id"] == 1
    assert parsed["o1"]["consignee_tel"] == "139****1234" and parsed["o1"]["create_hour"] == "09"
    rejects = {r["order_id"]: r["reason"] for r in cdc.order_rejects(messages).collect()}
    assert rejects == {"o2": "bad_amount", "o3": "bad_create_time", "o4": "bad_amount", "o5": "bad_create_time"}


def test_user_latest_takes_highest_change(spark):
    entries = [
        entry(5, "user_info", "UPDATE", [{"id": "u1", "user_level": "3", "birthday": "0000-00-00"}]),
        entry(2, "user_info", "INSERT", [{"id": "u1", "user_level": "1", "birthday": "2000-03-14"}]),
    ]
    users = cdc.parse_user(cdc.forward(changes(spark, entries)))
    latest = cdc.user_latest(users).collect()
    assert [(r["id"], r["user_level"], r["birthday"], r["change_id"]) for r in latest] == [("u1", "3", None, 5)]
