"""Message-broker transport for live deployments: topic streams in, topic messages out.

Messages travel in an envelope of ``topic``, ``value`` (JSON text) and
``arrival_ts``.  Offline, the file streams of :mod:`shopflow.sources.tables` and
the topic folders written by the jobs play the same role.  These functions need
Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_stream(
    spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest", min_partitions: int | None = None
) -> DataFrame:
    """Envelope stream of one or more comma-separated topics.

    With no committed checkpoint the stream starts at ``starting_offsets``;
    afterwards the query's checkpoint decides, so a restart neither skips nor
    repeats messages.  ``min_partitions`` splits large topic partitions across
    more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    raw = reader.load()
    return raw.select("topic", F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrival_ts"))


def publish(messages: DataFrame, servers: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish unkeyed messages to the topic named on each row (columns ``topic`` and ``value``)."""
    return (
        messages.select("topic", F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
