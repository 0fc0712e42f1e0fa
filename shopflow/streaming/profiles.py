"""Every version of each user's profile, with the time from which and until which it held.

Changes are kept by their position in the database's log.  Versions are worked out anew for
the buckets of users that a batch touches, so a change that arrives late can split, move or
renumber the versions around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import strict_date
from shopflow.operators import cdc, orders
from shopflow.schemas import PROFILE_CHANGE, PROFILE_VERSION
from shopflow.sources import store
from shopflow.sources.tables import stream_table
from shopflow.sources.versions import VersionedTable
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming.mirror import ROW_IMAGES_SQL
from shopflow.streaming.runner import replay_partitions, run_to_end, start

PROFILE = ["login_name", "user_level", "birthday", "gender"]

def profile_changes(changes: DataFrame) -> DataFrame:
    """One row per change of a user row: the profile it leaves, or that the user was deleted."""
    images = cdc.row_images(changes).where(F.col("table_name") == "user_info")
    row = F.coalesce("after", "before")
    typed = images.select(
        row.getItem("id").alias("id"), "change_id", "row_no",
        *[F.col("after").getItem(c).alias(c) for c in ("login_name", "user_level")],
        strict_date(F.col("after").getItem("birthday")).alias("birthday"),
        F.col("after").getItem("gender").alias("gender"),
        "executed_at", F.col("after").isNull().alias("deleted"),
    )
    return typed.where(F.col("id").isNotNull()).withColumn("bucket", orders.state_bucket(F.col("id")))


def profile_versions(changes: DataFrame) -> DataFrame:
    """Versions with their validity, from all changes of the users in question."""
    order = Window.partitionBy("id").orderBy("change_id", "row_no")
    profile = F.struct(*PROFILE)
    # The profile that is open before a change is the one its predecessor left, if any.
    opened = F.lag(F.when(~F.col("deleted"), profile)).over(order)
    seen = changes.withColumn("_open", opened)
    starts = ~F.col("deleted") & (F.col("_open").isNull() | ~F.col("_open").eqNullSafe(profile))
    ends = F.col("deleted") & F.col("_open").isNotNull()
    turns = seen.withColumn("_starts", starts).where(F.col("_starts") | ends)
    dated = turns.withColumn("valid_to", F.lead("executed_at").over(order)).where("_starts")
    return dated.select("id", F.row_number().over(order).alias("version"), *PROFILE,
                        F.col("executed_at").alias("valid_from"), "valid_to", "bucket")


def start_profile_history(changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep all profile changes in ``out/changes`` and the versions they make in ``out/history``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = profile_changes(batch).persist()
        try:
            buckets = [row[0] for row in new.select("bucket").distinct().collect()]
            if not buckets:
                return
            store.merge_into(spark, f"{out}/changes", new, PROFILE_CHANGE, ["id", "change_id", "row_no"], ["bucket"], [])
            known = VersionedTable(spark, f"{out}/changes", PROFILE_CHANGE, "bucket").read(buckets)
            VersionedTable(spark, f"{out}/history", PROFILE_VERSION, "bucket").replace(profile_versions(known), buckets)
        finally:
            new.unpersist()

    return start(changes, checkpoint, apply, trigger)


def user_history_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the change feed through the profile history job; return all versions."""
    run = new_run_dir(spark, "user_history_job")
    with replay_partitions(spark, root, "db_changes"):
        stream = stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True)
        run_to_end(start_profile_history(stream, f"{run}/out", f"{run}/checkpoint"))
    return store.read_keyed(spark, f"{run}/out/history", PROFILE_VERSION).drop("bucket")


# Profile versions after the whole change feed (DuckDB).
USER_HISTORY_SQL = f"""
WITH c AS (SELECT coalesce(a, b)['id'] AS id, change_id, row_no, executed_at, a IS NULL AS deleted,
    a['login_name'] AS login_name, a['user_level'] AS user_level, a['gender'] AS gender,
    CASE WHEN regexp_full_match(a['birthday'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN CAST(try_strptime(a['birthday'], '%Y-%m-%d') AS DATE) END AS birthday
  FROM ({ROW_IMAGES_SQL}) WHERE table_name = 'user_info' AND (a IS NOT NULL OR b IS NOT NULL)),
p AS (SELECT *, [login_name, user_level, CAST(birthday AS VARCHAR), gender] AS profile FROM c WHERE id IS NOT NULL),
o AS (SELECT *, lag(CASE WHEN NOT deleted THEN profile END) OVER (PARTITION BY id ORDER BY change_id, row_no) AS before_it FROM p),
t AS (SELECT *, NOT deleted AS starts FROM o
  WHERE (NOT deleted AND before_it IS DISTINCT FROM profile) OR (deleted AND before_it IS NOT NULL)),
d AS (SELECT *, lead(executed_at) OVER (PARTITION BY id ORDER BY change_id, row_no) AS valid_to FROM t)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY change_id, row_no) AS INTEGER) AS version,
  login_name, user_level, birthday, gender, executed_at AS valid_from, valid_to
FROM d WHERE starts
"""
