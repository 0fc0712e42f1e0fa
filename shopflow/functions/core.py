"""Scalar column functions: time, masking, money and id helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Creation times are written exactly as yyyy-MM-dd HH:mm:ss.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (independent of the session time zone)."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, by integer arithmetic (no zone lookup)."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Two-digit UTC hour ('00'..'23') of epoch milliseconds."""
    hour = F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def text_date(text: Column | str) -> Column:
    """Date part of a 'yyyy-MM-dd HH:mm:ss' text (validate it first with strict_datetime_ok)."""
    return F.to_date(F.substring(_col(text), 1, 10))


def text_hour(text: Column | str) -> Column:
    """Two-digit hour of a 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(_col(text), 12, 2)


def local_date(ms: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of epoch milliseconds in a business time zone (UTC by integer arithmetic)."""
    if zone.upper() == "UTC":
        return utc_date(ms)
    return F.to_date(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), zone))


def local_hour(ms: Column | str, zone: str = "UTC") -> Column:
    """Two-digit hour of epoch milliseconds in a business time zone."""
    if zone.upper() == "UTC":
        return utc_hour(ms)
    return F.date_format(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), zone), "HH")


def day_start_ts(day: str | _dt.date) -> Column:
    """UTC midnight of a date as a timestamp literal, for range filters that reach the scan."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
    return F.lit(start)


def mask_phone(tel: Column | str) -> Column:
    """First 3 characters, '****', last 4 characters; null stays null.

    Short values overlap ('1234' -> '123****1234') and the mask is not idempotent,
    so it must be applied exactly once, when an order is parsed.
    """
    t = _col(tel)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.left(t, F.lit(3)), F.lit("****"), F.right(t, F.lit(4)))
    )


def clean_decimal_text(text: Column | str) -> Column:
    """Text with surrounding white space removed, null when it is not a plain decimal number."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed)


def money_sum(amount: Column | str) -> Column:
    """Exact sum of money amounts, returned as double; null when every input is null.

    Amounts are added as decimals of eight places, so fractions of a cent count and the
    result does not depend on how rows are partitioned.  If an amount or the sum has more
    than 30 digits before the point, everything is added as doubles instead.
    """
    value = _col(amount).cast("double")
    exact = value.try_cast("decimal(38,8)")
    total = F.when(F.count(exact) == F.count(value), F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(value))


def strict_datetime_ok(text: Column | str) -> Column:
    """True when text is a real date-time written exactly yyyy-MM-dd HH:mm:ss."""
    t = _col(text)
    return F.coalesce(
        t.rlike(DATETIME_TEXT)
        & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False),
    )


def utc_text_ms(text: Column | str) -> Column:
    """Epoch milliseconds of text written exactly yyyy-MM-dd HH:mm:ss, read as UTC; else null."""
    t = _col(text)
    hours, minutes, seconds = (F.substring(t, start, 2).cast("long") for start in (12, 15, 18))
    total = F.unix_date(text_date(t)) * F.lit(86_400) + hours * 3600 + minutes * 60 + seconds
    return F.when(strict_datetime_ok(t), total * 1000)


def strict_date(text: Column | str) -> Column:
    """The date of text written exactly yyyy-MM-dd, or null ('0000-00-00', '2024-02-30', null)."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def user_age(birthday: Column | str, as_of: str | _dt.date) -> Column:
    """Whole 365-day periods from birthday to as_of (not calendar years); null without birthday."""
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    days = F.datediff(F.lit(d), _col(birthday))
    return F.floor(days / 365).cast("int")


def alert_id(mid: Column | str, ts_ms: Column | str) -> Column:
    """Alert key: device id, '_', epoch minute of the alert time."""
    minute = F.floor(_col(ts_ms) / 60_000).cast("long")
    return F.concat(_col(mid), F.lit("_"), minute.cast("string"))


def alert_day(ts_ms: Column | str) -> Column:
    """yyyyMMdd text of the UTC date of the alert time; names the daily alert partition."""
    return F.date_format(utc_date(ts_ms), "yyyyMMdd")


def hour_spine(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours '00'..'23' as a one-column DataFrame named hour."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
