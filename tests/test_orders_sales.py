from shopflow.operators import cdc, orders, sales
from tests.builders import changes, entry, line, order


def _messages(spark, entries):
    return cdc.forward(changes(spark, entries))


def test_first_order_flag_one_per_user(spark):
    entries = [entry(1, "order_info", "INSERT", [
        order("o2", "u1", created="2024-01-15 10:00:00"), order("o1", "u1", created="2024-01-15 10:00:00"),
        order("o3", "u1", created="2024-01-14 23:00:00"), order("o4", None), order("o5", "u2"),
    ])]
    flagged = orders.first_order_flag(cdc.parse_order(_messages(spark, entries)))
    assert {r["id"]: r["if_first_order"] for r in flagged.collect()} == {
        "o1": "0", "o2": "0", "o3": "1", "o4": "0", "o5": "1",
    }


def test_state_lookup_known_buyers(spark):
    entries = [entry(1, "order_info", "INSERT", [order("o1", "u1"), order("o2", "u2"), order("o3", "u3")])]
    flagged = orders.first_order_flag(cdc.parse_order(_messages(spark, entries)))
    state = spark.createDataFrame([("u1", "1", "o0"), ("u3", "1", "o3")], "user_id string, if_first_order string, first_order_id string")
    got = {r["id"]: (r["known"], r["if_first_order"]) for r in orders.user_state_lookup(flagged, state).collect()}
    assert got == {"o1": (True, "0"), "o2": (False, "1"), "o3": (True, "1")}


def test_interval_join_bounds(spark):
    entries = [
        entry(1, "order_detail", "INSERT", [line("l1", "o1")], arrival_s=1000 - 15),
        entry(2, "order_info", "INSERT", [order("o1")], arrival_s=1000),
        entry(3, "order_detail", "INSERT", [line("l2", "o1")], arrival_s=1000 + 30),
        entry(4, "order_detail", "INSERT", [line("l3", "o1")], arrival_s=1000 + 3600),
        entry(5, "order_detail", "INSERT", [line("l4", "o1")], arrival_s=1000 + 3700),
        entry(6, "order_detail", "INSERT", [line("l5", "o9")], arrival_s=1000),
        entry(7, "order_detail", "INSERT", [line("l2", "o1")], arrival_s=1100),
    ]
    m = _messages(spark, entries)
    o, d = cdc.parse_order(m), cdc.parse_order_detail(m)
    joined = sales.sale_interval_join(o, d)
    assert sorted(r["order_detail_id"] for r in joined.collect()) == ["l1", "l2", "l3"]
    unmatched = {r["order_detail_id"]: (r["reason"], r["gap_s"]) for r in sales.unmatched_order_lines(o, d).collect()}
    assert unmatched == {"l4": ("outside_window", 3700), "l5": ("no_order", None)}
    unbounded = sales.sale_interval_join(o, d, None, None)
    assert unbounded.count() == 4


def test_enrich_search_and_shares(spark):
    entries = [
        entry(1, "order_info", "INSERT", [order("o1", "u1"), order("o2", "u2"), order("o3", "u3")], arrival_s=10),
        entry(2, "order_detail", "INSERT", [line("l1", "o1", " Red WIDGET "), line("l2", "o2", "blue widget"),
                                            line("l3", "o3", "red gadget")], arrival_s=11),
        entry(3, "user_info", "INSERT", [{"id": "u1", "user_level": "1", "birthday": "2004-01-01", "gender": "F"}]),
        entry(4, "user_info", "UPDATE", [{"id": "u1", "user_level": "4", "birthday": "2004-01-01", "gender": "F"}]),
        entry(5, "user_info", "INSERT", [{"id": "u2", "user_level": "2", "birthday": None, "gender": ""}]),
    ]
    m = _messages(spark, entries)
    joined = sales.sale_interval_join(cdc.parse_order(m), cdc.parse_order_detail(m))
    enriched = sales.sale_user_enrich(joined, cdc.user_latest(cdc.parse_user(m)), "2024-01-15")
    by_line = {r["order_detail_id"]: (r["user_gender"], r["user_level"], r["user_age"]) for r in enriched.collect()}
    assert by_line == {"l1": ("F", "4", 20), "l2": (None, "2", None), "l3": (None, None, None)}
    matches = sales.sale_search(enriched, "2024-01-15", "widget RED")
    assert [r["order_detail_id"] for r in matches.collect()] == ["l1"]
    everything = sales.sale_search(enriched, "2024-01-15", "  ")
    assert everything.count() == 3
    shares = {r["band"]: (r["lines"], r["pct"]) for r in sales.sale_age_share(everything).collect()}
    assert shares == {"20-29": (1, 100 / 3), "unknown": (2, 200 / 3)}
    page = sales.sale_page(everything, 2, 2, 3).collect()
    assert [(r["pos"], r["total"]) for r in page] == [(3, 3)]


def test_order_payment_daily_counts_each_payment_once(spark):
    pay = {"id": "p1", "order_id": "o1", "total_amount": "10.00", "payment_time": "2024-01-15 09:30:00"}
    entries = [
        entry(1, "order_info", "INSERT", [order("o1"), order("o2")], arrival_s=10),
        entry(2, "payment_info", "INSERT", [pay], arrival_s=20),
        entry(3, "payment_info", "INSERT", [pay], arrival_s=30),
    ]
    ch = changes(spark, entries)
    got = orders.order_payment_daily(cdc.parse_order(cdc.forward(ch)), cdc.payments(ch)).collect()
    assert [(r["orders"], r["paid_orders"], r["paid_amount"], r["pay_rate"], r["avg_minutes_to_pay"]) for r in got] == [
        (2, 1, 10.0, 0.5, 30.0)
    ]


def test_device_retention_next_day_and_week(spark):
    import datetime as dt

    from shopflow.operators import actives

    day = dt.date(2024, 1, 1)
    keys = [("a", day), ("a", day + dt.timedelta(days=1)), ("b", day), ("b", day + dt.timedelta(days=7)), ("b", day)]
    dau = spark.createDataFrame(keys, "mid string, log_date date")
    got = {r["day"]: (r["devices"], r["returned_1d"], r["returned_7d"]) for r in actives.device_retention(dau).collect()}
    assert got[day] == (2, 1, 1)
    assert got[day + dt.timedelta(days=1)] == (1, 0, None)
    assert got[day + dt.timedelta(days=7)] == (1, None, None)
