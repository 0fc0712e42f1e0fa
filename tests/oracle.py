"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["log_feed", "db_changes", "provinces", "ordered_users", "dau_stored", "sku_categories", "alert_writes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def rows(values) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Spark rows equal the SQL rows as multisets (column order of the Spark result)."""
    got = rows(spark_df.collect())
    rel = con.sql(sql)
    cols = spark_df.columns
    expected = rows(con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()) if set(cols) <= set(rel.columns) else None
    assert expected is not None, f"reference SQL lacks columns {set(cols) - set(rel.columns)}"
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
