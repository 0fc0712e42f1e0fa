from shopflow.plans import alerts as plans
from tests.builders import event, feed


def _plan(df):
    return df._jdf.queryExecution().toString()


BASE = [(1, event("d1", "a", "coupon"), 10), (2, event("d1", "b", "coupon"), 20), (3, event("d1", "c", "coupon"), 30)]


def test_windows_never_send_a_growing_side_whole_to_every_task(spark, scratch_dir):
    feed(spark, BASE).write.parquet(f"{scratch_dir}/log_feed.parquet")
    windows = plans.coupon_alert_windows(spark, scratch_dir)
    assert "Broadcast" not in _plan(windows) and windows.count() == 56


def _merged_plans(monkeypatch):
    """The plans of all windows that are merged into an alert table from now on."""
    seen, merge = [], plans.merge_alerts

    def watched(spark, path, windows):
        seen.append(_plan(windows))
        merge(spark, path, windows)

    monkeypatch.setattr(plans, "merge_alerts", watched)
    return seen


def test_history_is_written_from_windows_without_a_broadcast(spark, scratch_dir, monkeypatch):
    feed(spark, BASE).write.parquet(f"{scratch_dir}/log_feed.parquet")
    seen = _merged_plans(monkeypatch)
    assert plans.alert_history(spark, scratch_dir, "20240101").count() == 6
    assert len(seen) == 1 and "Broadcast" not in seen[0]


def test_upserted_windows_come_from_a_plan_without_a_broadcast(spark, scratch_dir, monkeypatch):
    feed(spark, BASE).write.parquet(f"{scratch_dir}/log_feed.parquet")
    seen, windows_of = [], plans.coupon_alert_windows

    def watched(*args):
        windows = windows_of(*args)
        seen.append(_plan(windows))
        return windows

    monkeypatch.setattr(plans, "coupon_alert_windows", watched)
    assert plans.alert_upsert(spark, scratch_dir).count() == 6
    assert len(seen) == 1 and "Broadcast" not in seen[0]
