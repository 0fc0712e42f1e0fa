"""The typed inputs every plan starts from, derived from the raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import day_start_ts

from shopflow.operators import cdc, intake
from shopflow.sources.tables import read_table

# Defaults of the dashboard queries: the report date and the span of the feed.
REPORT_DATE = "2024-01-15"
FEED_FIRST_DAY = "2024-01-01"
FEED_LAST_DAY = "2024-01-30"
SEARCH_KEYWORD = "widget"


def logs(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Parsed app logs, optionally only those received on [first_day, last_day] (UTC).

    The day range is a filter on ``received_at`` itself, so it reaches the Parquet
    scan as a pushed filter and skips row groups outside the range.
    """
    feed = read_table(spark, root, "log_feed")
    if first_day is not None:
        feed = feed.where(F.col("received_at") >= day_start_ts(first_day))
    if last_day is not None:
        end = _dt.date.fromisoformat(last_day) + _dt.timedelta(days=1)
        feed = feed.where(F.col("received_at") < day_start_ts(end))
    return intake.parse_logs(feed)


def startups(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    return intake.parse_startup(logs(spark, root, first_day, last_day))


def events(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    return intake.parse_event(logs(spark, root, first_day, last_day))


def messages(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Change messages of all topics, or of one, for which only its own entries are read."""
    changes = read_table(spark, root, "db_changes")
    return cdc.forward(changes if topic is None else cdc.entries_of(changes, topic))


def orders(spark: SparkSession, root: str) -> DataFrame:
    return cdc.parse_order(messages(spark, root, "order_info"))


def details(spark: SparkSession, root: str) -> DataFrame:
    return cdc.parse_order_detail(messages(spark, root, "order_detail"))


def users(spark: SparkSession, root: str) -> DataFrame:
    return cdc.parse_user(messages(spark, root, "user_info"))


def stored_dau(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dau_stored")


def ordered_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ordered_users")


def provinces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provinces")
