"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors become binary codes: rotated, and reduced to signs.  The rotation is learned by
iterative quantisation, which turns the axes until the signs of the vectors, less their
mean, lose as little as possible.  The codes themselves keep the mean: how often two signs
agree then follows from the cosine alone, wherever the vectors lie.  Codes are cut into
substrings, each the key of a table of its own; vectors that share a key in any table are
compared by the cosine of the original vectors.

Substrings get longer as the collection grows, so that keys stay selective, and there are
as many tables as it takes to find 97 % of the pairs right at the threshold (closer pairs
are found more surely).  When one code has too few bits for that, further rotations are
learned from other starting points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.blocks import map_groups, paired_blocks
from shopflow.operators.components import connected_components
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

COSINE = 0.9
FOUND = 0.97
KEY_ROWS = 32  # rows that share a key by chance, about
SAMPLE_ROWS = 10_000
ROUNDS = 20

LINKED = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Iterative quantisation: the rotation whose signs fit the rotated vectors best."""
    start = np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2)
    rotation = np.linalg.qr(start)[0]
    for _ in range(ROUNDS if len(vectors) else 0):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = left @ right
    return rotation


def table_plan(rows: int, width: int) -> tuple[int, int]:
    """Bits per key and number of tables for a collection of this size."""
    bits = min(max(8, math.ceil(math.log2(max(rows, 1) / KEY_ROWS))) if rows > KEY_ROWS else 8, width, 62)
    alike = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - FOUND) / math.log(1 - alike))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_keys(nodes: DataFrame, bits: int, tables: int, width: int) -> DataFrame:
    """Add ``keys``, one per table, to nodes with a ``vector``.

    Rotations are learned on up to 10,000 vectors, chosen by hash.
    """
    sample = nodes.select("vector", F.xxhash64("node").alias("h")).orderBy("h").limit(SAMPLE_ROWS).toArrow()
    known = unit(_matrix(sample["vector"]).astype(float)) if sample.num_rows else np.zeros((0, width))
    centre = known.mean(axis=0) if len(known) else np.zeros(width)
    per_code = width // bits
    rotations = np.concatenate([learn_rotation(known - centre, i)[:, : per_code * bits] for i in range(-(-tables // per_code))], axis=1)
    rotations = rotations[:, : tables * bits]
    powers = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = unit(_matrix(batch["vector"]).astype(float)) @ rotations > 0
                keys = signs.reshape(batch.num_rows, tables, bits) @ powers
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    return nodes.mapInArrow(run, "node long, n_rows long, vector array<double>, keys array<long>")


def _links(rows: pa.Table) -> dict[str, list] | None:
    """Links of one group: per node how many rows it links to, and its smallest fellow.

    A pair that shares several keys counts in the first of those tables only.
    """
    vectors, keys = unit(_matrix(rows["vector"])), _matrix(rows["keys"])
    nodes, block, home = (rows[c].to_numpy() for c in ("node", "block", "home"))
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= COSINE, 1))
    here = (block[a] != block[b]) | (home[a] & home[b])
    a, b = a[here], b[here]
    first = np.concatenate([(keys[a[i : i + 50_000]] == keys[b[i : i + 50_000]]).argmax(axis=1) for i in range(0, len(a), 50_000)] or [a])
    counted = first == rows["table"][0].as_py()
    a, b = a[counted], b[counted]
    if not len(a):
        return None
    weights = rows["n_rows"].to_numpy()
    links = np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
    root = nodes.copy()
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (before == root).all():
            break
    some = links > 0
    return {"node": nodes[some], "links": links[some].astype(np.int64), "root": root[some]}


def _sound(embedding: Column) -> Column:
    """Components as doubles, or null for vectors that can't have a cosine."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(x - x == 0.0, F.lit(False)))
    return F.when(finite & F.exists(values, lambda x: x != 0.0), values)


def near_duplicates(vectors: DataFrame, folder: str) -> DataFrame:
    """Link vectors with a cosine of at least 0.9 and group them by links.

    ``vectors`` has vec_id and embedding.  Returns per row vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable) and kept (whether that is its
    own).  Null and zero vectors, and those with null or non-finite components, link with
    nothing; shorter vectors count as padded with zeros; rows repeating id and vector are one.
    """
    spark = vectors.sparkSession
    vectors.select("vec_id", _sound(F.col("embedding")).alias("vector")).distinct().write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width <= 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", padded)

    # Equal vectors are one node, however many there are.
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("n_rows"))
    nodes.select("node", "n_rows", "vector").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    bits, tables = table_plan(nodes.count(), width)
    with_keys(nodes, bits, tables, width).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    entries = keyed.select("*", F.posexplode("keys").alias("table", "value")).withColumn("key", F.xxhash64("table", "value")).drop("value")
    entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/shared")
    members = entries.join(spark.read.parquet(f"{folder}/shared"), "key")
    map_groups(paired_blocks(members, "key", "n", "node"), _links, LINKED, "node long, links long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")), f"{folder}/groups")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    described = nodes.join(counts, "node", "left").join(groups.withColumnRenamed("id", "node"), "node", "left")
    described.select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    ).write.parquet(f"{folder}/described")
    out = rows.join(spark.read.parquet(f"{folder}/described"), "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"), new_run_dir(spark, "embedding-dedup"))
