"""Streaming jobs over inputs split into several files (one micro-batch each):
stream equals batch, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow import streaming
from shopflow.operators import actives, cdc, intake
from shopflow.plans import inputs
from shopflow.schemas import DAU
from shopflow.sources import store
from shopflow.sources.tables import read_table, stream_table
from shopflow.streaming import jobs
from shopflow.streaming.runner import run_to_end
from tests.builders import changes, entry, feed, line, order, startup
from tests.oracle import rows


@pytest.fixture(scope="module")
def split_root(spark, small, tmp_path_factory):
    """The sf0.001 tables with log_feed and db_changes split into three files each, in arrival order."""
    root = str(tmp_path_factory.mktemp("split"))
    for name, key in (("log_feed", "log_offset"), ("db_changes", "change_id")):
        df = read_table(spark, small, name)
        bounds = df.approxQuantile(key, [1 / 3, 2 / 3], 0.0)
        edges = [None, *bounds, None]
        for lo, hi in zip(edges, edges[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col(key) >= lo)
            if hi is not None:
                part = part.where(F.col(key) < hi)
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    for name in ("dau_stored", "ordered_users", "provinces"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    return root


def _not_late(df, limit_s):
    return df.where(F.col("arrival_ts") <= F.col("received_at") + F.expr(f"INTERVAL {limit_s} SECONDS"))


def test_dau_stream_equals_batch_and_restart_is_idempotent(spark, split_root, scratch_dir):
    table, checkpoint = f"{scratch_dir}/dau", f"{scratch_dir}/cp"
    stored = inputs.stored_dau(spark, split_root)
    store.merge_into(spark, table, stored, DAU, ["mid", "log_date"], ["log_date"], [F.col("ts")])
    for _ in range(2):
        run_to_end(jobs.start_dau(stream_table(spark, split_root, "log_feed", 1), table, checkpoint))
        got = rows(store.read_keyed(spark, table, DAU).select(*DAU.fieldNames()).collect())
        feed = _not_late(read_table(spark, split_root, "log_feed"), 86400)
        first = actives.first_startup(intake.parse_startup(intake.parse_logs(feed)))
        expected = rows(actives.merged_dau(stored, first).collect())
        assert got == expected


def test_dau_ties_across_batches(spark, scratch_dir):
    """Equal times: the full order decides between streamed rows, but a row stored before wins."""
    source, table = f"{scratch_dir}/log_feed.parquet", f"{scratch_dir}/dau"
    stored = actives.first_startup(intake.parse_startup(intake.parse_logs(feed(spark, [(0, startup("m2", "u5"), 60)]))))
    store.merge_into(spark, table, stored, DAU, ["mid", "log_date"], ["log_date"], [F.col("ts")])
    for offset, uid in enumerate(["u9", "u1", "u3"]):
        batch = [(10 * offset + i, startup(mid, uid), 60) for i, mid in enumerate(["m1", "m2"])]
        feed(spark, batch).coalesce(1).write.mode("append").parquet(source)
        run_to_end(jobs.start_dau(stream_table(spark, scratch_dir, "log_feed", 1), table, f"{scratch_dir}/cp"))
    got = {r.mid: r.uid for r in store.read_keyed(spark, table, DAU).collect()}
    assert got == {"m1": "u1", "m2": "u5"}


def test_user_table_job_equals_latest(spark, split_root):
    got = rows(streaming.user_table_job(spark, split_root, max_files_per_trigger=1).collect())
    expected = rows(cdc.user_latest(inputs.users(spark, split_root)).collect())
    assert got == expected


def test_log_intake_publishes_each_routed_log_once(spark, split_root):
    got = streaming.log_intake(spark, split_root, max_files_per_trigger=1)
    expected = intake.routed_messages(inputs.logs(spark, split_root))
    assert rows(got.select("log_offset", "topic", "log_date").collect()) == rows(
        expected.select("log_offset", "topic", "log_date").collect()
    )


def test_sale_job_matches_interval_join(spark, split_root):
    got = streaming.sale_detail_job(spark, split_root, max_files_per_trigger=1)
    from shopflow.operators import sales

    expected = sales.sale_interval_join(inputs.orders(spark, split_root), inputs.details(spark, split_root))
    assert rows(got.select(*sales.SALE_COLUMNS).collect()) == rows(expected.collect())


def test_redelivered_order_does_not_extend_the_join(spark, scratch_dir):
    """The hour counts from an order's first arrival, however many batches lie between."""
    batches = [
        [entry(1, "order_info", "INSERT", [order("o1")], 0)],
        [entry(2, "order_info", "INSERT", [order("o2")], 400)],
        [entry(3, "order_info", "INSERT", [order("o1")], 750)],
        [entry(4, "order_detail", "INSERT", [line("l2", "o2")], 1800)],
        [entry(5, "order_detail", "INSERT", [line("l2", "o2")], 2700)],
        [entry(6, "order_detail", "INSERT", [line("l1", "o1")], 3900)],
    ]
    for batch in batches:
        changes(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/db_changes.parquet")
    got = streaming.sale_detail_job(spark, scratch_dir, max_files_per_trigger=1).collect()
    assert [(r.order_detail_id, r.order_id, r.user_level) for r in got] == [("l2", "o2", None)]


JOB_SQL = {
    "sale_detail_job": streaming.SALE_DETAIL_JOB_SQL,
    "dau_job": streaming.DAU_JOB_SQL,
    "coupon_alert_job": streaming.COUPON_ALERT_JOB_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_jobs_match_reference_sql(spark, medium, name):
    from tests.oracle import assert_same, duck

    sql = JOB_SQL[name]
    assert assert_same(getattr(streaming, name)(spark, medium), duck(medium), sql) > 0


def _snapshot(spark, path, schema=None):
    reader = spark.read if schema is None else spark.read.schema(schema)
    return rows(reader.parquet(path).drop("batch").collect())


def _forget_last_commit(checkpoint):
    import os

    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_intake_batch_replay_changes_nothing(spark, split_root, scratch_dir):
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    run_to_end(jobs.start_log_intake(stream_table(spark, split_root, "log_feed", 1), out, checkpoint))
    before = (_snapshot(spark, f"{out}/topics"), _snapshot(spark, f"{out}/rejects"))
    replayed = _forget_last_commit(checkpoint)
    run_to_end(jobs.start_log_intake(stream_table(spark, split_root, "log_feed", 1), out, checkpoint))
    after = (_snapshot(spark, f"{out}/topics"), _snapshot(spark, f"{out}/rejects"))
    assert replayed >= 1 and before == after


def test_order_batch_replay_changes_nothing(spark, split_root, scratch_dir):
    from shopflow.schemas import ORDER_TABLE, USER_STATE

    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    run_to_end(jobs.start_orders(stream_table(spark, split_root, "db_changes", 1), out, checkpoint))
    before = (_snapshot(spark, f"{out}/orders", ORDER_TABLE), _snapshot(spark, f"{out}/state", USER_STATE))
    _forget_last_commit(checkpoint)
    run_to_end(jobs.start_orders(stream_table(spark, split_root, "db_changes", 1), out, checkpoint))
    after = (_snapshot(spark, f"{out}/orders", ORDER_TABLE), _snapshot(spark, f"{out}/state", USER_STATE))
    assert len(before[0]) > 0 and before[0] == after[0]
    assert [r[:3] for r in before[1]] == [r[:3] for r in after[1]]
