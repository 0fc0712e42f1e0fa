"""The nightly closing of the books over stored revisions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import epoch_ms, utc_date
from shopflow.operators import books, cdc, intake
from shopflow.plans import changes as _changes
from shopflow.plans import inputs
from shopflow.plans import intake as _intake
from shopflow.schemas import DAY_REVISION
from shopflow.sources import store
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir


def last_closing(*feeds: DataFrame) -> _dt.date | None:
    """The first midnight after the last arrival in any of the feeds."""
    days = [feed.agg(F.date_add(utc_date(epoch_ms(F.max("arrival_ts"))), 1)).first()[0] for feed in feeds]
    return max((d for d in days if d is not None), default=None)


def day_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ended day's active devices, orders and amount as first reported and as corrected since.

    The first run closes all nights but the last, the second run the last one alone.  What
    each closing adds is worked out once and stored, since both runs need it.
    """
    logs, entries = read_table(spark, root, "log_feed"), read_table(spark, root, "db_changes")
    until = last_closing(logs, entries)
    if until is None:
        return spark.createDataFrame([], DAY_REVISION).drop("close_date")
    arrived = F.col("arrival_ts").isNotNull()
    orders = cdc.parse_order(cdc.forward(cdc.entries_of(entries.where(arrived), "order_info")))
    startups = intake.parse_startup(intake.parse_logs(logs.where(arrived)))
    added = books.additions(startups, inputs.stored_dau(spark, root), orders).checkpoint()
    path = new_run_dir(spark, "day_close") + "/revisions"
    books.close_books(spark, path, added, until - _dt.timedelta(days=1))
    books.close_books(spark, path, added, until)
    return store.read_keyed(spark, path, DAY_REVISION).drop("close_date")


# Reference SQL (DuckDB): the figures of every day at every midnight, taken from all rows that had
# arrived by then; a revision is a midnight at which they differ from the one before.
DAY_CLOSE_SQL = (
    "WITH s AS (SELECT p.mid, p.log_date, f.arrival_ts FROM (" + _intake.PARSE_STARTUP_SQL + ") AS p "
    "JOIN log_feed AS f USING (log_offset) UNION ALL "
    "SELECT mid, log_date, TIMESTAMPTZ '1970-01-01 00:00:00+00' FROM dau_stored), "
    "o AS (" + _changes.PARSE_ORDER_SQL + "), "
    "c AS (SELECT CAST(unnest(generate_series((SELECT CAST(min(log_date) AS TIMESTAMP) FROM s), "
    "(SELECT date_trunc('day', greatest((SELECT max(arrival_ts) FROM log_feed), (SELECT max(arrival_ts) FROM db_changes)) "
    "AT TIME ZONE 'UTC') + INTERVAL 1 DAY), INTERVAL 1 DAY)) AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed_at), "
    "d AS (SELECT log_date AS day, closed_at, count(DISTINCT mid) AS dau FROM s JOIN c ON s.arrival_ts < c.closed_at "
    "AND s.log_date < CAST(c.closed_at AT TIME ZONE 'UTC' AS DATE) GROUP BY ALL), "
    "a AS (SELECT create_date AS day, closed_at, count(*) AS orders, "
    "CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS order_amount FROM o JOIN c ON o.arrival_ts < c.closed_at "
    "AND o.create_date < CAST(c.closed_at AT TIME ZONE 'UTC' AS DATE) GROUP BY ALL), "
    "f AS (SELECT day, closed_at, coalesce(dau, 0) AS dau, coalesce(orders, 0) AS orders, coalesce(order_amount, 0) AS order_amount "
    "FROM d FULL JOIN a USING (day, closed_at)), "
    "l AS (SELECT *, lag((dau, orders, order_amount), 1, (0, 0, 0)) OVER (PARTITION BY day ORDER BY closed_at) AS before FROM f) "
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY closed_at) AS INT) AS revision, closed_at, dau, orders, order_amount "
    "FROM l WHERE (dau, orders, order_amount) <> before"
)
