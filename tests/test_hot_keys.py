"""Long chains, very busy accounts and very large orders.  All rows are made up for the tests."""

from __future__ import annotations

from itertools import combinations

from shopflow.operators import marketing, products


def test_ring_over_a_long_chain(spark, scratch_dir):
    """Sixty accounts in a row, each sharing a device only with the next one, and a ring apart."""
    rows = [(f"d{i}", [f"u{i:02}", f"u{i + 1:02}"]) for i in range(60)] + [("d0", ["u00"]), ("u05", ["x", None])]
    alerts = spark.createDataFrame(rows, "mid string, uids array<string>")
    got = {r.uid: tuple(r)[1:] for r in marketing.abuse_rings(alerts, scratch_dir + "/g").collect()}
    assert got == {f"u{i:02}": ("u00", 61, 60, 61) for i in range(61)} | {"x": ("x", 1, 1, 1)}


def test_order_takes_the_last_start_of_a_busy_account(spark):
    starts = [("u", f"m{i % 7}", f"c{i % 3}", i * 60_000) for i in range(5000)]
    starts += [("u", "m0", None, 0), ("u", None, "c9", 4999 * 60_000), (None, "m", "c", 5)]
    times = {"a": "1970-01-01 00:00:00", "b": "1970-01-01 10:00:30", "c": "1970-02-01 00:00:00", "d": "1969-12-31 23:59:59"}
    placed = [(i, "u", 1.0, t) for i, t in times.items()] + [("e", None, 1.0, times["b"]), ("f", "new", 1.0, times["b"])]
    out = marketing.order_channel(
        spark.createDataFrame(placed, "id string, user_id string, total_amount double, create_time string"),
        spark.createDataFrame(starts, "uid string, mid string, ch string, ts long"),
    ).collect()
    assert {r.id: (r.mid, r.ch, r.startup_ts) for r in out} == {
        "a": ("m0", None, 0), "b": ("m5", "c0", 600 * 60_000), "c": (None, "c9", 4999 * 60_000),
        "d": (None, None, None), "e": (None, None, None), "f": (None, None, None),
    }


def test_pairs_of_a_large_order_meet_once(spark, monkeypatch):
    monkeypatch.setattr(products, "PAIR_BLOCK", 10)
    baskets = {"big": [f"s{i:02}" for i in range(45)], "small": ["s01", "s00"], "one": ["s07"]}
    lines = [(order, sku) for order, skus in baskets.items() for sku in skus + skus[:1]] + [(None, "s00"), ("one", None)]
    out = products.basket_pairs(spark.createDataFrame(lines, "order_id string, sku_id string")).collect()
    expected = {pair: 1 for pair in combinations(baskets["big"], 2)} | {("s00", "s01"): 2}
    assert {(r.sku_a, r.sku_b): r.orders_both for r in out} == expected and len(out) == len(expected)
    assert next(r.lift for r in out if (r.sku_a, r.sku_b) == ("s00", "s01")) == 2 * 3 / (2 * 2)
