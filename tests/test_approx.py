"""Approximate distinct counts against exact counts over the real tables."""

from pyspark.sql import functions as F

from shopflow.operators import actives
from shopflow.plans import inputs


def _logs(spark, root, cols):
    s = inputs.startups(spark, root).select(*cols)
    return s.unionByName(inputs.events(spark, root).select(*cols))


def test_daily_devices_within_tolerance(spark, medium):
    est = actives.approx_daily_devices(inputs.startups(spark, medium), inputs.events(spark, medium))
    exact = (
        _logs(spark, medium, ["log_date", "area", "mid"]).where(F.col("mid").isNotNull())
        .groupBy("log_date", "area").agg(F.count_distinct("mid").alias("exact"))
    )
    rows = est.join(exact, ["log_date", "area"], "full_outer").collect()
    assert rows
    for r in rows:
        limit = 0.05 * r["exact"] if r["exact"] >= 100 else 5
        assert abs(r["devices_est"] - r["exact"]) <= limit, r


def test_span_devices_and_accounts_within_tolerance(spark, medium):
    est = actives.approx_span_devices(inputs.startups(spark, medium), inputs.events(spark, medium))
    exact = _logs(spark, medium, ["os", "mid", "uid"]).groupBy("os").agg(
        F.count_distinct("mid").alias("d"), F.count_distinct("uid").alias("a")
    )
    rows = est.join(exact, "os", "full_outer").collect()
    assert rows
    for r in rows:
        for got, want in ((r["devices_est"], r["d"]), (r["accounts_est"], r["a"])):
            limit = 0.03 * want if want >= 1000 else 30
            assert abs(got - want) <= limit, r
