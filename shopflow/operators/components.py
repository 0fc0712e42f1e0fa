"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest node reachable from each node that has an edge: ``id``, ``component``.

    ``edges`` has ``a`` and ``b`` of one orderable type, in any direction, repeated or not.
    Each round takes over the smallest label among a node's neighbours, then the label of
    that label, so long chains shrink by jumps.  Labels are written to ``folder`` after
    every round; joins therefore have plain sides, whose large partitions Spark can
    split, and a node with very many edges only ever meets partial minima.
    """
    spark = edges.sparkSession
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    first = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
    first.select("id", F.least("id", "b").alias("label"), F.lit(True).alias("changed")).write.parquet(f"{folder}/labels-0")
    done = 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{done}")
        if labels.where("changed").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        target = stepped.select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = stepped.join(target, "label").select("id", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("changed"))
        done += 1
        jumped.write.parquet(f"{folder}/labels-{done}")
