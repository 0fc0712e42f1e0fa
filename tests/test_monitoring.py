from shopflow.operators import intake, monitoring
from tests.builders import feed, startup


def test_retries_across_bucket_boundaries(spark):
    same = startup("m1")
    rows = [
        (1, same, 9.9),    # first copy
        (2, same, 10.1),   # 0.2 s later, next 10 s bucket: a retry
        (3, same, 20.1),   # exactly 10 s after the previous copy: a retry
        (4, same, 30.2),   # 10.1 s later: not a retry
        (5, startup("m2"), 30.2),
        (6, startup("m2"), 30.2),  # same time, later offset: a retry
    ]
    got = monitoring.retried_logs(intake.parse_logs(feed(spark, rows))).collect()
    assert sorted((r["mid"], r["retries"], r["rows"]) for r in got) == [("m1", 2, 4), ("m2", 1, 2)]


def test_bodies_are_never_sent_whole_to_every_task(spark, scratch_dir):
    """Nearly every body is different, so a list of them grows with the feed."""
    path = f"{scratch_dir}/feed"
    feed(spark, [(1, startup("m1"), 1), (2, startup("m1"), 2)]).write.parquet(path)
    got = monitoring.retried_logs(intake.parse_logs(spark.read.parquet(path)))
    assert "Broadcast" not in got._jdf.queryExecution().toString()
    assert [(r["mid"], r["retries"], r["rows"]) for r in got.collect()] == [("m1", 1, 2)]
