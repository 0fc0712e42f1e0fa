"""A current copy of the shop's database tables, kept up to date from the change feed.

Each source table has a stored table of its own.  The newest change of an id decides, and a
deletion is remembered like any other change, so older changes that arrive late neither
overwrite a newer row nor bring a deleted one back.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import cdc, orders
from shopflow.schemas import COPIED_ROW
from shopflow.sources import store
from shopflow.sources.tables import stream_table
from shopflow.sources.workspace import new_run_dir
from shopflow.streaming.runner import replay_partitions, run_to_end, start, write_batch


def _without_id(images: DataFrame) -> DataFrame:
    """Marks changes with an image that lacks its id: nobody can say which row they are about."""
    lacking = [F.col(side).isNotNull() & F.col(side).getItem("id").isNull() for side in ("before", "after")]
    return images.withColumn("no_id", F.coalesce(lacking[0] | lacking[1], F.lit(False)))


def row_states(images: DataFrame) -> DataFrame:
    """What each change leaves behind: the row as written, and the end of a row that lost its id."""
    old, new = F.col("before").getItem("id"), F.col("after").getItem("id")
    written = F.when(new.isNotNull(), F.struct(new.alias("id"), F.col("after").alias("row_values"), F.lit(False).alias("deleted")))
    gone = F.when(old.isNotNull() & ~old.eqNullSafe(new),
                  F.struct(old.alias("id"), F.lit(None).cast("map<string,string>").alias("row_values"), F.lit(True).alias("deleted")))
    states = images.select("table_name", "change_id", "row_no", F.explode(F.array_compact(F.array(written, gone))).alias("s"))
    return states.select("table_name", "s.id", "s.row_values", "change_id", "row_no", "s.deleted",
                         orders.state_bucket(F.col("s.id")).alias("bucket"))


def start_mirror(changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one table per source table under ``out/tables``; changes without an id go to ``out/rejects``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        images = _without_id(cdc.row_images(batch)).persist()
        try:
            aside = images.where("no_id").select("change_id", "row_no", "table_name", F.to_json("before").alias("before"),
                                                 F.to_json("after").alias("after"))
            write_batch(aside, f"{out}/rejects", batch_id)
            states = row_states(images.where("not no_id"))
            # The tables of one database are few.
            for (name,) in images.select("table_name").distinct().collect():
                rows = states.where(F.col("table_name") == name)
                store.merge_into(batch.sparkSession, f"{out}/tables/{quote(name, safe='')}", rows, COPIED_ROW, ["id"],
                                 ["bucket"], [-F.col("change_id"), -F.col("row_no")])
        finally:
            images.unpersist()

    return start(changes, checkpoint, apply, trigger)


def copied_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows of all copied tables that are not deleted."""
    copies = spark.createDataFrame([], COPIED_ROW)
    for name in store.names_in(spark, f"{out}/tables"):
        copies = copies.union(store.read_keyed(spark, f"{out}/tables/{name}", COPIED_ROW))
    return copies.where("not deleted").select("table_name", "id", "row_values", "change_id")


def shop_mirror_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the change feed through the mirror job; return every copied row."""
    run = new_run_dir(spark, "shop_mirror_job")
    with replay_partitions(spark, root, "db_changes"):
        stream = stream_table(spark, root, "db_changes", max_files_per_trigger, spread=True)
        run_to_end(start_mirror(stream, f"{run}/out", f"{run}/checkpoint"))
    return copied_rows(spark, f"{run}/out")


# Changed rows of the shop database with their images as maps (DuckDB).
ROW_IMAGES_SQL = """
SELECT change_id, table_name, event_type, executed_at, arrival_ts, row_no,
  CASE WHEN len(r.before) > 0 THEN map_from_entries(r.before) END AS b,
  CASE WHEN len(r.after) > 0 THEN map_from_entries(r.after) END AS a
FROM (SELECT change_id, table_name, event_type, executed_at, arrival_ts, u.r AS r, u.ordinality AS row_no
  FROM db_changes, unnest(rows) WITH ORDINALITY AS u(r, ordinality)
  WHERE database = 'shopdb' AND entry_type = 'ROWDATA' AND len(rows) > 0)
"""

# The copied tables after the whole change feed.
SHOP_MIRROR_SQL = f"""
WITH c AS (SELECT *, a['id'] AS new_id, b['id'] AS old_id FROM ({ROW_IMAGES_SQL})
  WHERE (a IS NULL OR a['id'] IS NOT NULL) AND (b IS NULL OR b['id'] IS NOT NULL)),
s AS (SELECT table_name, new_id AS id, a AS row_values, change_id, row_no FROM c WHERE new_id IS NOT NULL
  UNION ALL SELECT table_name, old_id, NULL, change_id, row_no FROM c WHERE old_id IS NOT NULL AND old_id IS DISTINCT FROM new_id)
SELECT table_name, id, row_values, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC, row_no DESC) AS newest FROM s)
WHERE newest = 1 AND row_values IS NOT NULL
"""
