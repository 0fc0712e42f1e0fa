"""Nightly closings: revisions by late data, closings run alone, broken off and repeated."""

import datetime as dt

import pytest

from shopflow.operators import books, cdc, intake, reports
from shopflow.schemas import DAY_REVISION
from shopflow.sources import store
from tests.builders import changes, entry, feed, order, startup

DAY = 86_400
JAN = dt.date(2024, 1, 1)


def _added(spark):
    logs = [
        (1, startup("m1"), 10), (2, startup("m1"), 20), (3, startup("m2"), 30, 1.2 * DAY), (4, startup("m1"), 1.5 * DAY),
        # Arrives exactly at a midnight, so only the next closing sees it.
        (5, startup("m3"), 40, DAY - 40),
    ]
    orders = [entry(1, "order_info", "INSERT", [order("o1", amount="0.10", created="2024-01-01 09:00:00")], 100),
              entry(2, "order_info", "INSERT", [order("o2", amount="0.20", created="2024-01-01 23:00:00")], 1.1 * DAY)]
    stored = spark.createDataFrame([("m9", dt.date(2023, 12, 31)), ("m2", JAN)], "mid string, log_date date")
    startups = intake.parse_startup(intake.parse_logs(feed(spark, logs)))
    return books.additions(startups, stored, cdc.parse_order(cdc.forward(changes(spark, orders))))


def _rows(spark, path):
    rows = store.read_keyed(spark, path, DAY_REVISION).collect()
    return sorted((r.day.day, r.revision, r.close_date.day, r.dau, r.orders, r.order_amount) for r in rows)


EXPECTED = [(1, 1, 2, 2, 1, 0.1), (1, 2, 3, 3, 2, 0.3), (2, 1, 3, 1, 0, 0.0), (31, 1, 1, 1, 0, 0.0)]


def test_late_data_adds_revisions_and_a_repeated_closing_adds_none(spark, scratch_dir):
    added, path = _added(spark), scratch_dir + "/nightly"
    for day in (1, 2, 2, 3, 3, 1):
        books.close_books(spark, path, added, dt.date(2024, 1, day))
    assert _rows(spark, path) == EXPECTED
    books.close_books(spark, scratch_dir + "/at-once", added, dt.date(2024, 1, 3))
    assert _rows(spark, scratch_dir + "/at-once") == EXPECTED


def test_forecast_takes_nothing_from_the_day_itself_or_later(spark):
    def forecasts(values):
        rows = [("dau", JAN + dt.timedelta(days=i), "09", float(v)) for i, v in enumerate(values)]
        report = spark.createDataFrame(rows, "metric string, day date, hour string, value double")
        return {r.day.day: r.forecast for r in reports.hourly_forecast(report).collect()}

    assert forecasts([1, 2, 3, 4, 5, 6, 700, 8, 9]) == {8: 4.0, 9: 4.5}
    assert forecasts([1, 2, 3, 4, 5, 6, 700, 0, 0])[8] == 4.0
