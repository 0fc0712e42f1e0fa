from pyspark.sql import functions as F

from shopflow.functions import (
    alert_day, alert_id, mask_phone, money_sum, strict_date, strict_datetime_ok, user_age, utc_date, utc_hour,
)


def test_mask_phone_overlaps_short_values_and_keeps_null(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("13900001234",), ("1234",), ("",), (None,), ("电话号码一二三四",)], "t string")
    got = [r[0] for r in df.select(mask_phone("t")).collect()]
    assert got == ["139****1234", "123****1234", "****", None, "电话号****一二三四"]


def test_user_age_counts_365_day_periods(spark):
    df = spark.createDataFrame([("2000-03-14",)], "b string").select(F.to_date("b").alias("b"))
    assert df.select(user_age("b", "2020-03-10")).first()[0] == 20


def test_strict_date_and_datetime(spark):
    df = spark.createDataFrame(
        [("2024-01-15 09:05:00",), ("2024-01-15",), ("2024/01/15 09:05:00",), ("2024-02-30 00:00:00",), (None,)],
        "t string",
    )
    assert [r[0] for r in df.select(strict_datetime_ok("t")).collect()] == [True, False, False, False, False]
    dates = spark.createDataFrame([("2000-03-14",), ("0000-00-00",), (None,), ("2000-3-14",)], "b string")
    got = [r[0] for r in dates.select(strict_date("b")).collect()]
    assert [str(g) if g else None for g in got] == ["2000-03-14", None, None, None]


def test_utc_date_hour_and_alert_keys(spark):
    df = spark.createDataFrame([(1704067199999,), (1704067200000,), (1705391819999,)], "ts long")
    got = df.select(utc_date("ts").cast("string"), utc_hour("ts"), alert_day("ts"), alert_id(F.lit("m"), "ts")).collect()
    assert [tuple(r) for r in got] == [
        ("2023-12-31", "23", "20231231", "m_28401119"),
        ("2024-01-01", "00", "20240101", "m_28401120"),
        ("2024-01-16", "07", "20240116", "m_28423196"),
    ]


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10, "a double").repartition(7)
    assert df.agg(money_sum("a")).first()[0] == 3.0


def test_mask_phone_matches_its_definition(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.one_of(st.none(), st.text(max_size=15), st.text(alphabet="0123456789", min_size=0, max_size=13))

    @settings(max_examples=40, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=30))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(mask_phone("t")).collect()]
        assert got == [None if v is None else v[:3] + "****" + v[-4:] for v in values]

    check()


def test_money_sum_is_exact_for_small_and_very_large_amounts(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "a double").select(money_sum("a")).first()[0]

    assert total(*[0.004] * 5) == 0.02
    assert total(*[0.1] * 10, None) == 1.0
    assert total(99999999999999999999.0, 1.0) == 1e20
    assert total(1e35, 1e35) == 2e35
    assert total(None) is None
