"""Jobs whose tables are rebuilt from stored state: reference SQL, several batches, replays."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators.holds import order_holds
from shopflow.sources.tables import read_table, stream_table
from shopflow.streaming import audit, holds, jobs, mirror, visits
from shopflow.streaming.runner import run_to_end
from tests.builders import EPOCH_MS, at, changes, entry, event, feed, line, order, startup
from tests.oracle import  rows
# Logs that come too late for an alert are left out, so this one needs them in order.
ORDERED = [(holds.order_hold_job, holds.ORDER_HOLD_SQL)]


@pytest.fixture(scope="module")
def shuffled_root(spark, small, tmp_path_factory):
    """The smallest feeds in five files each, so that many rows arrive out of order."""
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name, key in (("log_feed", "log_offset"), ("db_changes", "change_id")):
        table = read_table(spark, small, name).withColumn("part", F.pmod(F.xxhash64(key), F.lit(5)))
        for part in range(5):
            table.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_late_log_joins_two_visits_and_a_replay_counts_nothing_twice(spark, scratch_dir):
    table, checkpoint = f"{scratch_dir}/visits", f"{scratch_dir}/cp"

    def run():
        run_to_end(visits.start_visits(stream_table(spark, scratch_dir, "log_feed", 1), table, checkpoint))
        return sorted((r.visit_start.timestamp() - at(0).timestamp(), r.logs, r.accounts, r.pages)
                      for r in visits.visits(spark, table).collect())

    def add(batch):
        feed(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log_feed.parquet")

    midnight = 86_400
    add([(1, startup("m", "u1"), midnight - 1500), (2, event("m", "u2", "share"), midnight + 1500)])
    assert run() == [(midnight - 1500, 1, 1, 0), (midnight + 1500, 1, 1, 1)]
    add([(3, event("m", "u1", "share"), midnight, 3600)])
    assert run() == [(midnight - 1500, 3, 2, 1)]
    _forget_last_commit(checkpoint)
    assert run() == [(midnight - 1500, 3, 2, 1)]
    add([(4, startup("m", "u1"), midnight + 1500 + 1801), (5, startup("m", "u1"), midnight, 86_401)])
    assert run() == [(midnight - 1500, 3, 2, 1), (midnight + 3301, 1, 1, 0)]


def _change(change_id, before, after, table="user_info"):
    image = [[{"name": k, "value": v} for k, v in (side or {}).items()] for side in (before, after)]
    return (change_id, "shopdb", table, "ROWDATA", "UPDATE", [{"before": image[0], "after": image[1]}], at(change_id), at(change_id))


def test_deletions_hold_against_older_changes(spark, scratch_dir):
    """Made-up changes: a late update of a deleted row, a row that changes its id, an image without id."""
    batches = [
        [_change(1, None, {"id": "a", "gender": "M"}), _change(5, {"id": "a"}, None), _change(2, None, {"id": "b"})],
        [_change(3, {"id": "a"}, {"id": "a", "gender": "F"}), _change(4, {"id": "b"}, {"id": "c"})],
        [_change(6, None, {"gender": "F"}), _change(7, None, {"id": "a", "gender": None})],
    ]
    seen = []
    for batch in batches:
        changes(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/db_changes.parquet")
        stream = stream_table(spark, scratch_dir, "db_changes", 1)
        run_to_end(mirror.start_mirror(stream, f"{scratch_dir}/out", f"{scratch_dir}/cp"))
        seen.append({r.id: (r.change_id, r.row_values) for r in mirror.copied_rows(spark, f"{scratch_dir}/out").collect()})
    assert seen == [{"b": (2, {"id": "b"})}, {"c": (4, {"id": "c"})}, {"c": (4, {"id": "c"}), "a": (7, {"id": "a", "gender": None})}]
    assert rows(spark.read.parquet(f"{scratch_dir}/out/rejects").select("change_id", "table_name").collect()) == [(6, "user_info")]


def test_holds_follow_replaced_orders_and_alerts(spark, scratch_dir):
    """Made-up accounts: u1 leaves the last window of minute 9, which is only known a batch later."""
    minute = EPOCH_MS // 60_000
    coupons = [(i, event("m", f"u{i}", "coupon"), second) for i, second in ((1, 299), (2, 301), (3, 302), (4, 303))]
    for batch in (coupons, [(9, startup("m"), 710), (10, event("m", "u1", "share"), 720)]):
        feed(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log_feed.parquet")

    def placed(change_id, oid, user, clock, arrival):
        return entry(change_id, "order_info", "INSERT", [order(oid, user, created=f"2024-01-01 {clock}")], arrival)

    batches = [
        [placed(1, "late", "u1", "00:20:00", 1200), placed(2, "early", "u1", "00:06:00", 360), placed(3, "moved", "u2", "00:20:00", 1200),
         placed(4, "before", "u1", "00:04:00", 240), placed(5, "nobody", None, "00:20:00", 1200), placed(6, "next", "u2", "23:00:00", 1200)],
        [placed(7, "moved", "u9", "00:20:00", 1100), placed(8, "tomorrow", "u3", "00:20:00", 1200)],
    ]
    for batch in batches:
        changes(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/db_changes.parquet")

    def run():
        jobs.replay_to_last_window(spark, scratch_dir, f"{scratch_dir}/control-{len(os.listdir(scratch_dir))}", lambda logs: holds.start_holds(
            logs, stream_table(spark, scratch_dir, "db_changes", 1), f"{scratch_dir}/out", f"{scratch_dir}/cp"), 1)

    run()
    expected = {"late": ("u1", 4, 1, f"m_{minute + 8}"), "early": ("u1", 1, 1, f"m_{minute + 5}"),
                "next": ("u2", 5, 1, f"m_{minute + 9}"), "tomorrow": ("u3", 5, 1, f"m_{minute + 9}")}
    held = {r.id: (r.user_id, r.alerts, r.devices, r.last_alert_id) for r in holds.held_orders(spark, f"{scratch_dir}/out").collect()}
    assert held == expected


def test_holds_equal_all_pairs(spark):
    """Made-up alerts and orders over three days, most of them of one account, many at the same time."""
    rng = random.Random(5)
    moment = lambda: rng.randrange(0, 3 * 86_400_000, 7_200_000)
    account = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    placed = [(f"o{i}", account(), float(i), moment()) for i in range(120)]
    named = list({(a, f"{m}_{t}"): (a, f"{m}_{t}", m, t) for a, m, t in ((account() or "c", rng.choice("xyz"), moment()) for _ in range(90))}.values())
    got = order_holds(spark.createDataFrame(placed, "id string, user_id string, total_amount double, ms long"),
                      spark.createDataFrame(named, "uid string, alert_id string, mid string, ms long"))
    expected = []
    for oid, user, amount, ms in placed:
        earlier = [a for a in named if a[0] == user and a[3] < ms]
        if earlier:
            last = min(earlier, key=lambda a: (-a[3], a[1]))[1]
            expected.append((oid, user, amount, len(earlier), len({a[2] for a in earlier}), last))
    assert rows(got.collect()) == rows(expected)


def test_audit_corrects_a_line_whose_order_comes_later(spark, scratch_dir):
    """Made-up changes: a line before its order, then the order with a copy that arrived earlier, and a replay."""
    seen = []
    for batch in (
        [entry(1, "order_detail", "INSERT", [line("l1", "o1"), line("l2", "o2")], 10), entry(2, "order_info", "INSERT", [order("o3", amount="x")], 10)],
        [entry(3, "order_info", "INSERT", [order("o1")], 30)],
        [entry(4, "order_info", "INSERT", [order("o1")], 20)],
        [],
    ):
        if batch:
            changes(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/db_changes.parquet")
        else:
            _forget_last_commit(f"{scratch_dir}/changes")
        feed(spark, []).write.mode("overwrite").parquet(f"{scratch_dir}/log_feed.parquet")
        run_to_end(audit.start_log_audit(stream_table(spark, scratch_dir, "log_feed"), f"{scratch_dir}/out", f"{scratch_dir}/logs"))
        run_to_end(audit.start_change_audit(stream_table(spark, scratch_dir, "db_changes", 1), f"{scratch_dir}/out", f"{scratch_dir}/changes"))
        unused = audit.unused_messages(spark, f"{scratch_dir}/out").collect()
        seen.append(sorted((r.outcome, json.loads(r.value)["id"], r.arrival_ts.timestamp() - at(0).timestamp()) for r in unused))
    rejected, alone = ("bad_amount", "o3", 10), ("no_order", "l2", 10)
    assert seen == [[rejected, ("no_order", "l1", 10), alone], [rejected, alone], *[[rejected, alone, ("repeat", "o1", 30)]] * 2]
