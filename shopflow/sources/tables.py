"""Input tables: batch reads and file-backed stream reads with fixed schemas.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Streams read the
same path with ``readStream`` and an explicit schema (a stream never infers one);
offline, the file source stands in for the message broker.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Input bytes of one task of a replay.  Parsed rows take about ten times as much as compressed files,
# so a task reads back some 80 MB of them, however large the table is.
BYTES_PER_TASK = 8 << 20


def replay_tasks(spark: SparkSession, root: str, *names: str) -> int:
    """In how many tasks to take in these tables: as many as their size asks for, at least one per core."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    size = 0
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        size += path.getFileSystem(conf).getContentSummary(path).getLength()
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / BYTES_PER_TASK))


# Tables whose rows carry JSON or nested row images that are expensive to parse.
PARSE_HEAVY = {"log_feed", "db_changes"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table, with its declared schema when there is one.

    A parse-heavy table that arrives in fewer splits than the session has cores
    (one large row group, say) is spread round-robin over the cores, so parsing
    is not confined to one task.  A large table already has many splits and is
    left as scanned.
    """
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if name in PARSE_HEAVY:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            # Sessions without RDD access keep the scan's own splits.
            return df
        if splits < cores:
            df = df.repartition(cores)
    return df


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
    spread: bool = False,
) -> DataFrame:
    """Streaming read of one input table (a folder or file of Parquet) in file order.

    ``spread`` deals each micro-batch round-robin over at least the session's cores, for
    sources that deliver a batch in fewer splits than that (a replay of one large file), and
    over more tasks for a larger table, so that none of them grows with it; a broker source
    would use its own ``minPartitions``.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema or schemas.INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A table written as a single file: stream its folder, filtered to that file name.
        folder, file_name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", file_name).parquet(folder or "/")
    else:
        stream = reader.parquet(path)
    if spread:
        stream = stream.repartition(replay_tasks(spark, root, name))
    return stream


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
