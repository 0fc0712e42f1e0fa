from pyspark.sql import functions as F

from shopflow.operators import actives, intake
from shopflow.plans.actives import merge_dau
from shopflow.schemas import DAU
from shopflow.sources import store
from tests.builders import feed, startup


def _startups(spark, rows):
    return intake.parse_startup(intake.parse_logs(feed(spark, rows)))


def test_first_startup_is_earliest_with_text_tie_breaks(spark):
    rows = [
        (1, startup("m1", "u9"), 500),
        (2, startup("m1", "u2"), 100),
        (3, startup("m1", "u1"), 100),
        (4, startup("m1", None), 100),
        (5, startup("m2"), 86399),
        (6, startup("m2"), 86401),
        (7, startup(None), 50),
    ]
    got = actives.first_startup(_startups(spark, rows)).orderBy("mid", "log_date").collect()
    assert [(r["mid"], r["uid"], str(r["log_date"])) for r in got] == [
        ("m1", None, "2024-01-01"), ("m2", "u1", "2024-01-01"), ("m2", "u1", "2024-01-02"),
    ]


def test_unseen_and_dedup_counts(spark):
    startups = _startups(spark, [(1, startup("m1"), 10), (2, startup("m1"), 20), (3, startup("m2"), 30)])
    stored = actives.first_startup(_startups(spark, [(9, startup("m1"), 5)]))
    assert sorted(r["log_offset"] for r in actives.unseen_devices(startups, stored).collect()) == [3]
    counts = actives.dedup_counts(startups, stored).first()
    assert (counts["before"], counts["after"], counts["new_devices"]) == (3, 1, 1)


def test_dau_merge_keeps_earliest_and_is_idempotent(spark, scratch_dir):
    path = scratch_dir + "/dau"
    late = actives.first_startup(_startups(spark, [(1, startup("m1", "late"), 500)]))
    early = actives.first_startup(_startups(spark, [(2, startup("m1", "early"), 100), (3, startup("m2"), 200)]))
    merge_dau(spark, path, late)
    merge_dau(spark, path, early)
    first = sorted(tuple(r) for r in store.read_keyed(spark, path, DAU).collect())
    merge_dau(spark, path, early)
    merge_dau(spark, path, late)
    again = sorted(tuple(r) for r in store.read_keyed(spark, path, DAU).collect())
    assert first == again
    assert [(r[0], r[1]) for r in first] == [("m1", "early"), ("m2", "u1")]
    merge_dau(spark, path, early.where(F.lit(False)))
    assert sorted(tuple(r) for r in store.read_keyed(spark, path, DAU).collect()) == first
