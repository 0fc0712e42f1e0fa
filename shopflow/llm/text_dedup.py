"""Near-duplicate documents by SetSketch registers, with every link confirmed exactly.

A document is the set of its five-word shingles.  Its sketch keeps, for each of many hash
functions, the smallest exponential value over the set, rounded down to a power of a base
near one: registers of 16 bits that merge by maximum.  Documents that agree on a whole
band of registers are candidates.  How many registers of two sketches are larger, smaller
and equal gives the likelihood of every possible similarity; pairs for which 0.75 is out
of the question are dropped, the others are confirmed on the full sets.

Only links that can still join two groups are looked at.  Documents with equal sets are
one node.  Each node is first compared with one leader, the best connected node that it
shares most bands with, which settles nearly all copies of one text with one comparison
each.  After that, nodes that share a band but no group yet are compared on their full sets,
block by block, and only links that join groups leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.blocks import map_groups, paired_blocks
from shopflow.operators.components import connected_components
from shopflow.llm.words import word_hashes
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

WORDS = 5
PERCENT = 75
# 28 bands of 4: a pair at similarity 0.75 shares none with a chance of 1 in 40,000.
BANDS, BAND = 28, 4
BASE, RATE = 1.001, 20.0
# Pairs are dropped if 0.75 or more is e**12 times less likely than the best estimate.
LEAST_SUPPORT = 12.0
LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])

_random = np.random.default_rng(20240101)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as lower case; a text of fewer than five words is one shingle, one without
    words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = min(WORDS, len(hashes))
    mixed = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ hashes[i : len(hashes) - n + 1 + i]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(least, (short[start : start + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def supported(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the registers of pairs (rows) leave a similarity of at least 0.75 possible."""
    if not len(a):
        return np.zeros(0, bool)
    counts = np.stack([(a > b).sum(1), (a < b).sum(1), (a == b).sum(1)], axis=1)[:, None, :]
    share = (n_a / (n_a + n_b))[:, None]
    similarity = np.linspace(0, 1, 81)[None, :] * np.minimum(n_a / n_b, n_b / n_a)[:, None]

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    larger = np.clip(chance(share - (1 - share) * similarity), 1e-9, 1)
    smaller = np.clip(chance(1 - share - share * similarity), 1e-9, 1)
    logs = np.log(np.stack([larger, smaller, np.clip(1 - larger - smaller, 1e-9, 1)], axis=2))
    likelihood = (counts * logs).sum(axis=2)
    enough = np.where(similarity >= PERCENT / 100 - 1e-9, likelihood, -np.inf).max(axis=1)
    return enough >= likelihood.max(axis=1) - LEAST_SUPPORT


def sketch(docs: DataFrame) -> DataFrame:
    """Per document its set's size, 128-bit ``node`` (equal for equal sets) and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketches = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()))
                sizes.append(len(found))
                sketches.append(registers(found).tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "registers"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node binary, registers binary")


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch["text"]]
            nodes = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([nodes, pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["node", "items"])

    return docs.mapInArrow(run, "node binary, items array<long>")


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sketches leave enough similarity possible."""
    for side in "ab":
        known = nodes.select(F.col("node").alias(side), F.col("registers").alias(f"r{side}"), F.col("n_shingles").alias(f"n{side}"))
        pairs = pairs.join(known, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, len(_FACTORS)) for c in ("ra", "rb"))
            keep = supported(a, b, batch["na"].to_numpy(), batch["nb"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a binary, b binary")


def _write_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, path: str) -> None:
    """Store the full shingle sets of some nodes, made again from their texts."""
    ids = nodes.join(wanted, "node", "left_semi").select(F.col("doc_id").alias("wanted")).distinct()
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    _sets(texts.select("text")).dropDuplicates(["node"]).write.parquet(path)


def _joining_links(rows: pa.Table) -> dict[str, list] | None:
    """Links between the nodes of one group that join components, none of them twice.

    Every node outside the largest component is held against all others at once, by
    counting how often each occurs among the holders of its shingles.
    """
    nodes, components = rows["node"].to_pylist(), rows["component"].to_pylist()
    labels = {c: i for i, c in enumerate(dict.fromkeys(components))}
    root = list(range(len(labels)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    own = np.array([labels[c] for c in components])
    if len(labels) < 2:
        return None
    lists = rows["items"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    _, items = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    holders = np.repeat(np.arange(len(nodes)), sizes)[np.argsort(items, kind="stable")]
    ends = np.cumsum(np.bincount(items))
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found: dict[str, list] = {"a": [], "b": []}
    for i in np.flatnonzero(own != np.bincount(own).argmax()).tolist():
        mine = items[bounds[i] : bounds[i + 1]]
        both = np.bincount(np.concatenate([holders[starts[t] : ends[t]] for t in mine.tolist()]), minlength=len(nodes))
        similar = (100 * both >= PERCENT * (sizes + sizes[i] - both)) & (own != own[i])
        for j in np.flatnonzero(similar).tolist():
            a, b = find(int(own[i])), find(int(own[j]))
            if a != b:
                root[a] = b
                found["a"].append(nodes[i])
                found["b"].append(nodes[j])
    return found if found["a"] else None


def _distinct_bands(members: DataFrame) -> DataFrame:
    """One band of those that hold the same nodes, which would only repeat each other's comparisons."""
    held = members.groupBy("band").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"x{i}") for i in (1, 2)])
    return held.groupBy("n", "x1", "x2").agg(F.min("band").alias("band")).select("band")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs that are similar enough on their full sets, written to ``folder``."""
    spark = pairs.sparkSession
    _likely(pairs, nodes).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("items").alias(f"s{side}")), side)
    shared = F.size(F.array_intersect("sa", "sb"))
    similar = pairs.select("a", "b", shared.alias("both"), (F.size("sa") + F.size("sb")).alias("sum")).where(
        F.col("both") * 100 >= (F.col("sum") - F.col("both")) * PERCENT
    )
    similar.select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.75, directly or in steps.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (whether that is the row's own).  Texts without words link with nothing; rows that
    repeat a doc_id are told apart by their texts; a null doc_id is never a group's smallest
    unless the group has no other.
    """
    spark = docs.sparkSession
    sketch(docs).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    (
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
        .write.parquet(f"{folder}/nodes")
    )
    nodes = spark.read.parquet(f"{folder}/nodes")

    # Nodes by band; only bands that several nodes share are kept.
    bands = nodes.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("registers", i * 2 * BAND + 1, 2 * BAND))))
    keyed = bands.select(F.xxhash64("pos", "col").alias("band"), "node")
    keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/shared")
    keyed.join(spark.read.parquet(f"{folder}/shared"), "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # Whatever is compared below shares a band, so texts are gone through once for all sets.
    _write_sets(members.select("node").distinct(), nodes, docs, f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # A text that others were copied from meets most of them in most of its bands, so the
    # node with the largest bands leads each band, and links to far more than a copy would.
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = members.join(weights, "node").groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    leaders.write.parquet(f"{folder}/leaders")
    led = members.select("band", "node").join(spark.read.parquet(f"{folder}/leaders"), "band")
    counted = led.where("node != leader").groupBy("node", "leader").count()
    closest = counted.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("a"))
    links = _confirmed(closest.select("a", F.col("node").alias("b")), nodes, sets, f"{folder}/first")
    groups = connected_components(links, f"{folder}/first/groups")

    # What is left: bands whose nodes are not all in one group yet.
    grouped = members.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "band", "n", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = grouped.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    grouped.join(mixed.select("band"), "band", "left_semi").write.parquet(f"{folder}/open")
    still_open = spark.read.parquet(f"{folder}/open")
    still_open = still_open.join(_distinct_bands(still_open), "band", "left_semi")
    with_sets = paired_blocks(still_open, "band", "n", "node").join(sets, "node")
    map_groups(with_sets, _joining_links, LINKS, "a binary, b binary").write.parquet(f"{folder}/more")
    groups = connected_components(links.union(spark.read.parquet(f"{folder}/more")), f"{folder}/groups")

    labelled = nodes.select("node", "doc_id").join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled.join(smallest, "component").select("node", "component_id").write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    # Texts without words share a node, but no group.
    out = sketches.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_copies(docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, unchanged.

    Rows without a doc_id stay, since nothing can name them; of rows that repeat both
    doc_id and text, one stays.
    """
    spark = docs.sparkSession
    near_duplicates(docs, folder).write.parquet(f"{folder}/result")
    rows = spark.read.parquet(f"{folder}/result").where("doc_id is not null")
    by_id = rows.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 or not kept")
    # Stored lists have a known size, so texts are not shuffled to meet a short one.
    by_id.write.parquet(f"{folder}/special")
    special = spark.read.parquet(f"{folder}/special")
    special.where("kept").select("doc_id").write.parquet(f"{folder}/repeated")
    once = docs.join(special.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(spark.read.parquet(f"{folder}/repeated"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated.select(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "text-dedup"))
