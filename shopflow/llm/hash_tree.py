"""A dataset manifest as a hash tree: one leaf per document, one tree per source, one root.

Three consecutive nodes make one node of the next level.  Trees are persistent: replacing a
leaf copies only the nodes above it and shares all others, so every suspect document gets a
version of its own for the price of one path.

A block is an aligned run of 3^7 nodes, and the subtree on top of it is built and versioned
inside one task.  The roots of the blocks are the nodes of the next, far smaller level,
which is cut into blocks again.  A version that leaves its block goes on upwards through the
siblings of the block's root, which reach each block with one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.numbering import numbered
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

FANOUT = 3
BLOCK_HEIGHT = 7
BLOCK_NODES = FANOUT**BLOCK_HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Siblings to the left and right of a node on each level, lowest first, as joined digests.
STEPS = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Node(NamedTuple):
    """An immutable node; a leaf has no parts."""

    digest: str
    parts: tuple[Node, ...] = ()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def join_nodes(parts: Sequence[Node]) -> Node:
    return Node(digest(*[part.digest for part in parts]), tuple(parts))


def height_of(size: int) -> int:
    """Levels above the nodes of one block, of a tree that has ``size`` such nodes."""
    height = 0
    while size > 1 and height < BLOCK_HEIGHT:
        size, height = -(-size // FANOUT), height + 1
    return height


def grow(leaves: Sequence[str], height: int) -> Node:
    """The tree over the leaves of one block; a lone leaf of height 0 is its own root."""
    level = [Node(leaf) for leaf in leaves]
    for _ in range(height):
        level = [join_nodes(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return level[0]


def with_leaf(tree: Node, height: int, at: int, leaf: str) -> tuple[Node, list[tuple[str, str]]]:
    """A version of a tree with another leaf at one place, and the siblings passed on the way up.

    Only the nodes above the leaf are new, all others belong to both versions.
    """
    if height == 0:
        return Node(leaf), []
    which, below = divmod(at, FANOUT ** (height - 1))
    part, siblings = with_leaf(tree.parts[which], height - 1, below, leaf)
    left, right = tree.parts[:which], tree.parts[which + 1 :]
    siblings.append(("".join([n.digest for n in left]), "".join([n.digest for n in right])))
    return join_nodes((*left, part, *right)), siblings


def _in_order(nodes: pa.Table) -> tuple[pa.Table, int]:
    """The nodes of a block by position, and the height of its tree."""
    return nodes.sort_by("pos"), height_of(nodes["size"][0].as_py())


def block_roots(nodes: DataFrame) -> DataFrame:
    """One node per block: the level above ``nodes`` (tree, pos, size, digest)."""

    def root(key: tuple, block: pa.Table) -> pa.Table:
        block, height = _in_order(block)
        size = -(-block["size"][0].as_py() // BLOCK_NODES)
        top = grow(block["digest"].to_pylist(), height).digest
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "pos": [key[1].as_py()], "size": [size], "digest": [top]})

    rows = nodes.select("tree", "pos", "size", "digest", F.expr(f"pos div {BLOCK_NODES}").alias("block"))
    return rows.groupBy("tree", "block").applyInArrow(root, "tree string, pos long, size long, digest string")


def upper_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The roots of all blocks, then those of the blocks that they make up, and so on.

    A node with ``size`` 1 is the root of its tree.
    """
    levels: list[DataFrame] = []
    nodes = leaves
    while True:
        path = f"{folder}/level-{len(levels) + 1}"
        block_roots(nodes).write.parquet(path)
        levels.append(leaves.sparkSession.read.parquet(path))
        nodes = levels[-1].where("size > 1")
        if nodes.isEmpty():
            return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """Root of every tree: tree, digest."""
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _steps(nodes: pa.Table, upper: pa.Table) -> tuple[pa.Table, pa.Array]:
    """The nodes of a block in order, each with its siblings all the way to the top."""
    nodes, height = _in_order(nodes)
    leaves, further = nodes["digest"].to_pylist(), upper["steps"][0].as_py()
    tree = grow(leaves, height)
    passed = [with_leaf(tree, height, i, leaf)[1] for i, leaf in enumerate(leaves)]
    steps = [[{"before": left, "after": right} for left, right in up] + further for up in passed]
    return nodes, pa.array(steps, _STEPS)


def _with_upper(nodes: DataFrame, above: DataFrame, visit, schema: str) -> DataFrame:
    """Bring the nodes of each block together with the row of ``above`` for the block's root."""
    blocks = nodes.withColumn("block", F.expr(f"pos div {BLOCK_NODES}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "pos")).applyInArrow(visit, schema)


def steps_up(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Siblings from the root of every lowest block to the very top: tree, pos, steps.

    ``above`` has the steps that follow on each tree's root (tree, steps); none if left out.
    """

    def node_steps(nodes: pa.Table, upper: pa.Table) -> pa.Table:
        nodes, steps = _steps(nodes, upper)
        return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "steps": steps})

    known = None
    for level in reversed(levels):
        ends = level.where("size = 1")
        ends = ends.withColumn("steps", F.expr(f"cast(array() as {STEPS})")) if above is None else ends.join(above, "tree")
        ends = ends.select("tree", "pos", "steps")
        if known is None:
            known = ends
        else:
            inner = _with_upper(level.where("size > 1"), known, node_steps, f"tree string, pos long, steps {STEPS}")
            known = ends.union(inner)
    return known


def audit(leaves: DataFrame, folder: str) -> DataFrame:
    """Check leaves against the manifest of all of them.

    ``leaves`` has doc_id, source, ``leaf`` and ``found`` (the digest of the document as it is
    now; null: unchanged).  Trees follow the order of sources (null first) and doc_ids (null
    first, equal ones by digest).  Returns a row per leaf, repeated rows included: doc_id,
    leaf, subroot (of its source), root, proof_sha256 (of all siblings on the way to the
    root), folded_root (of the version that holds ``found`` instead) and verified.
    No leaves give no rows.
    """
    spark = leaves.sparkSession
    # A prefix keeps the null source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    named = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "found")
    # Written first, since sorting reads its input twice.
    named.write.parquet(f"{folder}/digests")
    nodes = numbered(spark.read.parquet(f"{folder}/digests"), "tree", ["doc_id", "digest"], f"{folder}/leaves")
    levels = upper_levels(nodes, folder)

    subroots = roots(levels)
    ranked = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", ["source"], f"{folder}/sources")
    top_levels = upper_levels(ranked, f"{folder}/top")
    top = roots(top_levels).first()

    def source_steps(sources: pa.Table, upper: pa.Table) -> pa.Table:
        sources, steps = _steps(sources, upper)
        return pa.table({"tree": sources["source"], "subroot": sources["digest"], "steps": steps})

    above = _with_upper(ranked, steps_up(top_levels), source_steps, f"tree string, subroot string, steps {STEPS}")
    above.write.parquet(f"{folder}/above")
    above = spark.read.parquet(f"{folder}/above")
    upper = steps_up(levels, above.select("tree", "steps")).join(above.select("tree", "subroot"), "tree")
    root = top.digest if top else None

    def check(nodes: pa.Table, upper: pa.Table) -> pa.Table:
        nodes, height = _in_order(nodes)
        leaves, found = nodes["digest"].to_pylist(), nodes["found"].to_pylist()
        tree, further = grow(leaves, height), [(s["before"], s["after"]) for s in upper["steps"][0].as_py()]
        proofs, folded = [], []
        for i, leaf in enumerate(leaves):
            version, siblings = with_leaf(tree, height, i, found[i] or leaf)
            at = version.digest
            for left, right in further:
                at = digest(left, at, right)
            folded.append(at)
            proofs.append(digest(*[side for step in siblings + further for side in step]))
        return pa.table({
            "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": upper["subroot"].take([0] * len(leaves)),
            "root": [root] * len(leaves), "proof_sha256": proofs, "folded_root": folded,
            "verified": [at == root for at in folded],
        })

    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return _with_upper(nodes, upper, check, f"doc_id {id_type}, leaf string, subroot string, root string, "
                       "proof_sha256 string, folded_root string, verified boolean")


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or - for null."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def tampering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and which of them a loss of line breaks would give away.

    Half of the documents, chosen by a checksum of their ids, are checked as if all line
    breaks had been taken out of their texts.
    """
    docs = read_table(spark, tables_dir, "documents")
    chosen = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    flat = leaf_digest([*FIELDS[:-1], F.replace("text", F.lit("\n"), F.lit(""))])
    leaves = docs.select("doc_id", "source", leaf_digest(FIELDS).alias("leaf"), F.when(chosen, flat).alias("found"))
    return audit(leaves, new_run_dir(spark, "hash-tree"))
