"""Hard negatives for contrastive training: rows of another label that score almost as high
as an anchor's positives.

Both searches are exact.  All vectors are cut into blocks, and a block is kept as buckets of
rows of similar length, longest first.  To reach a wanted score, a row must be long enough,
which ends the search at the first bucket that is too short, and must point close enough to
the anchor.  The angle that is left gives a feasible range of values for each coordinate, so
the sorted lists of the anchor's few largest coordinates (its focus) leave candidates that
lie in all ranges, and only those are scored.

Anchors stream past the blocks, so a block with very many anchors needs no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.bit_sliced import quantised
from shopflow.llm.numbering import numbered
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share (in percent) of the positive, and at most as much.
LEAST_PERCENT = 80

# Rows of a bucket are at least this share of its longest row.
LENGTH_RATIO = 0.9
FOCUS = 4
# Ranges are widened by this much against rounding; scores themselves are exact.
SLACK = 1e-9
BLOCK_BYTES = 32 << 20

FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                   ("vec_id", pa.int64()), ("score", pa.int64())])
FOUND_DDL = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows, shorter ones padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class Bucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, float(lengths[0])
        self._vectors = vectors
        self._directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self._lists:
            order = np.argsort(self._directions[:, axis])
            self._lists[axis] = order, self._directions[order, axis]
        return self._lists[axis]

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Places of rows that can have at least this cosine with a direction."""
        if cosine <= 0:
            return slice(None)
        angle = np.arccos(min(1.0, cosine))
        own = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - SLACK
        high = np.cos(np.maximum(0, own - angle)) + SLACK
        spans = [np.searchsorted(self._list(f)[1], [lo, hi + SLACK]) for f, lo, hi in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        start, end = spans[best]
        if 2 * (end - start) > len(self.rows):
            return slice(None)  # scoring all rows costs less than looking at most of them twice
        places = self._list(focus[best])[0][start:end]
        for i, axis in enumerate(focus):
            if i != best:
                values = self._directions[places, axis]
                places = places[(values >= low[i]) & (values <= high[i])]
        return places

    def scores(self, places: np.ndarray | slice, anchor: np.ndarray, length: float) -> np.ndarray:
        # No partial sum exceeds the product of the lengths, so floats are exact below 2^53.
        if length * self.longest < 2**52:
            return (self._vectors[places].astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
        return self._vectors[places] @ anchor


class Block:
    """All rows of a block in buckets, longest first."""

    def __init__(self, table: pa.Table, width: int):
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["q"], width)
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self._ids, self._labels = ids[order], labels[order]
        vectors, lengths = vectors[order], lengths[order]
        self._buckets, start = [], 0
        while start < len(order):
            end = int(np.searchsorted(-lengths, -LENGTH_RATIO * lengths[start], side="right"))
            rows = np.arange(start, end)
            self._buckets.append(Bucket(rows, vectors[rows], lengths[rows]))
            start = end

    def search(self, anchor_id: int, label: int, same: bool, anchor: np.ndarray, bands: Sequence[tuple], k: int) -> list[tuple]:
        """The k best rows in each band of scores (lowest and highest; None: any).

        Only rows of the anchor's label, or only rows of others, take part, and never the
        anchor itself.  Equal scores go to the smaller id.  Returns (band, id, score).
        """
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        direction = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        best: list[list[tuple[int, int]]] = [[] for _ in bands]  # (-score, id), in order
        for bucket in self._buckets:
            # What a row needs to get into one of the lists.
            floors = []
            for (low, _), found in zip(bands, best):
                last = -found[-1][0] if len(found) == k else None
                floors.append(max((x for x in (low, last) if x is not None), default=-np.inf))
            needed, reach = min(floors), length * bucket.longest
            if needed > 0 and needed > reach * (1 + SLACK):
                break
            cosine = needed / reach * (1 - SLACK) if reach > 0 and needed > 0 else 0.0
            places = bucket.candidates(direction, focus, cosine)
            scores, rows = bucket.scores(places, anchor, length), bucket.rows[places]
            fits = (self._labels[rows] == label) == same
            fits &= (scores >= needed) & (self._ids[rows] != anchor_id)
            scores, ids = scores[fits], self._ids[rows[fits]]
            for (low, high), floor, found in zip(bands, floors, best):
                chosen = scores >= floor
                if high is not None:
                    chosen &= scores <= high
                s, i = scores[chosen], ids[chosen]
                if len(s) > k:
                    near = s >= np.partition(s, -k)[-k]
                    s, i = s[near], i[near]
                first = np.lexsort((i, -s))[:k]
                found[:] = sorted(found + list(zip((-s[first]).tolist(), i[first].tolist())))[:k]
        return [(band, i, -s) for band, found in enumerate(best) for s, i in found]


def least_score(positive: int) -> int:
    """The lowest score that a negative may have beside a positive."""
    return -(-LEAST_PERCENT * positive // 100)


def _answers(block: Block, anchors: pa.RecordBatch, width: int, k: int) -> pa.RecordBatch:
    found = []
    vectors = matrix(anchors["q"], width)
    for row, (anchor_id, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
        # Without positives this is the search for them.
        known = positives if positives is not None else [{"id": None, "score": None}]
        bands = [(None, None) if p["score"] is None else (least_score(p["score"]), p["score"]) for p in known]
        for band, vec_id, score in block.search(anchor_id, label, positives is None, vectors[row], bands, k):
            found.append((anchor_id, known[band]["id"], known[band]["score"], vec_id, score))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*found)) or [[]] * 5, FOUND)], schema=FOUND)


def search_blocks(rows: DataFrame, anchors: DataFrame, width: int, k: int) -> DataFrame:
    """Send each anchor past the blocks it names; the k best rows of each block come back.

    ``rows`` has block, id, label and q; ``anchors`` also has ``positives`` (id and score),
    null where those are what is looked for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        index = None
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if kinds[start] % 2 == 0:
                    if index is not None or (held and held[0]["block"][0] != part["block"][0]):
                        held, index = [], None
                    held.append(part)
                    continue
                if index is None:
                    index = Block(pa.Table.from_batches(held), width)
                    held = []
                yield _answers(index, part, width, k)

    columns = ["block", "id", "label", "q"]
    kept = rows.select(*columns, F.lit(0).alias("asks"), F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"))
    both = kept.unionByName(anchors.select(*columns, F.lit(1).alias("asks"), "positives"))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, FOUND_DDL)


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has ``id``, ``label`` (both integers) and ``q`` (array of long).  An anchor's
    positives are its best rows of the same label by inner product; the negatives of a
    positive are the best rows of other labels that score between 80 % of it and all of it.
    Equal scores go to the smaller id.  Rows with a null in any of the three take no part, nor
    do vectors of length 2^31 or more, whose scores could exceed a long.  Of rows that repeat
    an id, the one with the smallest label and vector counts.  Shorter vectors count as padded
    with zeros.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; nothing where there is no positive or no negative.
    """
    spark = vectors.sparkSession
    sound = "id is not null and label is not null and q is not null and forall(q, x -> x is not null)"
    squares = F.aggregate("q", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    known = vectors.where(sound).withColumn("length", F.sqrt(squares)).where(F.col("length") < 2**31)
    single = known.groupBy("id").agg(F.min(F.struct("label", "q", "length")).alias("row")).select("id", "row.*")
    placed = numbered(single.withColumn("all", F.lit(0)), "all", ["label", F.desc("length"), "id"], f"{folder}/vectors")

    total, width = placed.agg(F.count("*"), F.max(F.size("q"))).first()
    width = max(1, width or 1)
    per_task = -(-total // (4 * spark.sparkContext.defaultParallelism))
    block_rows = max(1, min(max(1024, per_task), BLOCK_BYTES // (8 * width)))
    blocks = -(-total // block_rows)
    rows = placed.select(F.expr(f"pos div {block_rows}").alias("block"), "id", "label", "q")
    anchors = rows.where(is_anchor).drop("block")

    # Rows are in order of labels, so those of one label fill a run of blocks.
    runs = rows.groupBy("label").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    asked = anchors.join(runs, "label").withColumn("block", F.explode(F.sequence("first", "last")))
    asked = asked.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>"))
    _best(search_blocks(rows, asked, width, positives), ["anchor_id"], positives).write.parquet(f"{folder}/positives")

    found = spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor_id").alias("id"))
    found = found.agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    others = F.explode(F.expr(f"sequence(0L, {max(0, blocks - 1)}L)"))
    near = search_blocks(rows, anchors.join(found, "id").withColumn("block", others), width, negatives)
    return _best(near, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector against all others.

    Every seventh vector counts under the next label, as a stand-in for wrong labels.
    """
    table = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    vectors = table.select(F.col("vec_id").alias("id"), label.alias("label"), quantised("embedding", SCALE).alias("q"))
    return mine(vectors, F.col("id") % 100 == 0, new_run_dir(spark, "hard-negatives"))
