"""Starting, finishing and restarting streaming queries, and idempotent batch writes.

Live jobs run a micro-batch every 5 seconds; a bounded replay (backfill, test)
runs with ``availableNow`` and stops when the input present at start is done.
Each query has its own checkpoint folder, so a stopped job resumes from its
committed offsets, and every sink is idempotent per batch id, so a batch that is
re-run after a failure leaves the outputs as they were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.tables import replay_tasks

LIVE_TRIGGER = {"processingTime": "5 seconds"}
REPLAY_TRIGGER = {"availableNow": True}
# The state of a stream lives on the disk of its executor, with a bounded part in memory.  The
# default store would hold two whole versions of it in the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Settings of the session for a while; then it gets its own back."""
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and its own checkpoint."""
    writer = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or REPLAY_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    # A query keeps the settings that it is started with.
    with _settings(stream.sparkSession, STATE_ON_DISK):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write one micro-batch as its own ``batch=<id>`` partitions, replacing any earlier attempt.

    Dynamic partition overwrite replaces exactly the (partition, batch) folders
    this batch produces, so a replayed batch never duplicates rows.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch")
        .format(fmt)
        .save(path)
    )


@contextmanager
def replay_partitions(spark: SparkSession, root: str, *tables: str) -> Iterator[int]:
    """Size the shuffle and state partitions of a replay to its input, then restore the setting.

    A streaming query fixes its state partition count when its checkpoint is
    created; a replay starts a fresh checkpoint, so it can follow the input size
    (at least one partition per core) instead of a session-wide default.
    """
    partitions = replay_tasks(spark, root, *tables)
    with _settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        yield partitions
