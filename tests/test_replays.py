"""How replays of large tables are dealt out, and where streams keep their state."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopflow import streaming
from shopflow.sources import tables
from shopflow.streaming import jobs, mirror, runner
from tests.builders import changes, entry, feed, order, startup


@pytest.fixture()
def large(spark, scratch_dir, monkeypatch):
    """Both feeds in one file each, with so small a task size that either takes more than 50 tasks."""
    feed(spark, [(1, startup("m1"), 1)]).coalesce(1).write.parquet(f"{scratch_dir}/log_feed.parquet")
    changes(spark, [entry(1, "order_info", "INSERT", [order("o1")])]).coalesce(1).write.parquet(f"{scratch_dir}/db_changes.parquet")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 20)
    return scratch_dir


@pytest.mark.parametrize("name", ["log_feed", "db_changes"])
def test_larger_tables_are_taken_in_by_more_tasks(spark, large, name):
    tasks = tables.replay_tasks(spark, large, name)
    assert tasks > 50
    stream = tables.stream_table(spark, large, name, spread=True)
    assert f"Repartition {tasks}, true" in stream._jdf.queryExecution().toString()


class Started(Exception):
    """Raised in place of starting a job, with the stream that it would read."""


def _stop_at_start(stream, *_):
    raise Started(stream)


@pytest.fixture()
def padded(spark, scratch_dir):
    """A change feed of one entry whose folder takes 400 MB; readers skip the empty space."""
    changes(spark, [entry(1, "order_info", "INSERT", [order("o1")])]).write.parquet(f"{scratch_dir}/db_changes.parquet")
    with open(f"{scratch_dir}/db_changes.parquet/_space", "wb") as space:
        space.truncate(400 << 20)
    return scratch_dir


def _largest_share(stream) -> float:
    """MB of the padded feed that one task of a replay takes in."""
    tasks = re.search(r"Repartition (\d+), true", stream._jdf.queryExecution().toString())
    return 400 / int(tasks[1])


def test_a_task_of_the_mirror_takes_in_little_of_a_large_feed(spark, padded, monkeypatch):
    monkeypatch.setattr(mirror, "start_mirror", _stop_at_start)
    with pytest.raises(Started) as started:
        mirror.shop_mirror_job(spark, padded)
    assert _largest_share(started.value.args[0]) <= 8


def test_a_task_of_the_sale_job_takes_in_little_of_a_large_feed(spark, padded, monkeypatch):
    monkeypatch.setattr(jobs, "start_sales", _stop_at_start)
    with pytest.raises(Started) as started:
        streaming.sale_detail_job(spark, padded)
    assert _largest_share(started.value.args[0]) <= 8


def test_merges_of_a_replay_follow_the_size_of_all_its_tables(spark, large):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with runner.replay_partitions(spark, large, "log_feed", "db_changes") as tasks:
        assert tasks > tables.replay_tasks(spark, large, "db_changes") > 50
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(tasks)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_state_is_kept_on_disk(spark, scratch_dir):
    feed(spark, [(1, startup("m1"), 1)]).write.parquet(f"{scratch_dir}/log_feed.parquet")
    counts = tables.stream_table(spark, scratch_dir, "log_feed").groupBy("partition_no").agg(F.count("*").alias("n"))
    found = []
    query = runner.start(counts, f"{scratch_dir}/checkpoint", lambda batch, _: found.extend(batch.collect()), output_mode="update")
    runner.run_to_end(query)
    assert [tuple(r) for r in found] == [(0, 1)]
    state = Path(scratch_dir, "checkpoint/state")
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
