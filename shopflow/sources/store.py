"""Keyed tables on partitioned Parquet: merge a batch of rows into a table.

No table format with ``MERGE`` is assumed.  Where a stored row can be replaced, a merge
reads only the parts that the batch touches, unions the batch, keeps one row per key by an
explicit preference and switches those parts to their new content in one step (see
:mod:`shopflow.sources.versions`).  Where stored rows always win, new keys are appended.
Replaying the same batch gives the same table, so streaming sinks built on it are idempotent.

It assumes one writer per table and keys that never move between partitions; a
``MERGE``-capable table format can replace :func:`merge_into` behind the same call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.versions import VersionedTable


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not table_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(f.getPath().getName() for f in listed)


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a keyed table with its declared schema (partition values keep their types)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    if table_exists(spark, f"{path}/versions"):
        return VersionedTable(spark, path, schema, schema.fieldNames()[0]).read()
    return spark.read.schema(schema).parquet(path)


def read_buckets(spark: SparkSession, path: str, keys: DataFrame, bucket_col: str = "bucket", schema: StructType | None = None) -> DataFrame:
    """Rows of a bucket-partitioned table in the buckets that ``keys`` names.

    The distinct bucket numbers (a few dozen at most) are fetched first, so the
    scan is pruned to those partition folders before any row is read.
    """
    buckets = [r[0] for r in keys.select(bucket_col).distinct().collect() if r[0] is not None]
    table = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    return table.where(F.col(bucket_col).isin(buckets))


def pick_one(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``prefer`` tuple.

    Implemented as ``min_by`` in a hash aggregate, so rows are combined map-side
    before the shuffle and a hot key does not pile all its rows onto one task.
    """
    cols = list(df.columns)
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    picked = df.groupBy(*keys).agg(F.min_by(payload, F.struct(*prefer)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], "_row.*").select(*cols)


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    prefer: Sequence[Column],
    stored_wins_ties: bool = True,
) -> None:
    """Upsert ``batch`` into the table at ``path``, keeping per key the preferred row.

    ``prefer`` orders candidates ascending; the first wins.  On a full tie the
    stored row wins when ``stored_wins_ties`` (so replays change nothing),
    otherwise the incoming one.  An empty batch leaves the table untouched.
    """
    columns = [f.name for f in schema.fields]
    (part,) = partition_cols
    # The batch is read twice (its partitions, then the merge): compute it once.
    batch = batch.select(*columns).persist()
    try:
        # The distinct partition values of one batch (days, hash buckets) are few.
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        if not touched:
            return
        table = VersionedTable(spark, path, schema, part)
        stored = table.read(touched).withColumn("_origin", F.lit(0))
        candidates = stored.unionByName(batch.withColumn("_origin", F.lit(1)))
        tie = F.col("_origin") if stored_wins_ties else -F.col("_origin")
        table.replace(pick_one(candidates, keys, [*prefer, tie]).drop("_origin"), touched)
    finally:
        batch.unpersist()


def insert_new(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    prefer: Sequence[Column] = (),
) -> None:
    """Append the rows of ``batch`` whose key is not stored yet; stored rows always win.

    For tables where an existing key is never replaced (orders by first arrival,
    write-once state, formed sales) nothing is rewritten: only the key columns of
    the touched partitions are read, the batch is anti-joined against them, and
    the remaining rows are appended.  A replayed batch finds all of its keys and
    appends nothing.  Within the batch, ``prefer`` picks one row per key.
    """
    columns = [f.name for f in schema.fields]
    batch = pick_one(batch.select(*columns), keys, [*prefer, F.lit(0)]).select(*columns).persist()
    try:
        touched = [tuple(r) for r in batch.select(*partition_cols).distinct().collect()]
        if not touched:
            return
        fresh = batch
        if table_exists(spark, path):
            stored_keys = (
                read_keyed(spark, path, schema)
                .where(_partition_filter(partition_cols, touched))
                .select(*keys)
            )
            fresh = batch.join(stored_keys, list(keys), "left_anti")
        fresh.write.mode("append").partitionBy(*partition_cols).parquet(path)
    finally:
        batch.unpersist()


def _partition_filter(partition_cols: Sequence[str], touched: list[tuple]) -> Column:
    if len(partition_cols) == 1:
        name = partition_cols[0]
        values = [v[0] for v in touched if v[0] is not None]
        cond = F.col(name).isin(values)
        if any(v[0] is None for v in touched):
            cond = cond | F.col(name).isNull()
        return cond
    cond = F.lit(False)
    for values in touched:
        term = F.lit(True)
        for name, v in zip(partition_cols, values):
            term = term & (F.col(name).isNull() if v is None else (F.col(name) == F.lit(v)))
        cond = cond | term
    return cond


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` as the full content of the partitions it covers (backfills)."""
    (part,) = partition_cols
    df = df.persist()
    try:
        covered = [r[0] for r in df.select(part).distinct().collect()]
        VersionedTable(df.sparkSession, path, df.schema, part).replace(df, covered)
    finally:
        df.unpersist()
