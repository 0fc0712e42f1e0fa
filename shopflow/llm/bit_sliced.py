"""Exact top-k search by inner product with bit-sliced indexes.

Components are turned into integers, and each dimension of a block of vectors is kept as
bitmaps, one per binary digit, one bit per vector.  A query's scores for the whole block
are sums of those bitmaps, shifted by the binary digits of the query's own components
and added with full adders on 64-bit words.  The result is bit-sliced as well, so the
best rows are found from its most significant slice downward: a slice either splits the
rows that are still level or settles some of them.  Rows level at the boundary in every
slice have equal scores, and the smaller ids win.

Blocks of vectors meet blocks of queries in separate tasks; each returns its k best rows
per query, and a window keeps the k best of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table

SCALE = 1024
BLOCK_ROWS = 4096
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(embedding: Column | str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component as long; null if the vector or a component is
    null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    # x - x is 0 for finite numbers only.
    sound = F.forall(values, lambda x: F.coalesce(x - x == 0.0, F.lit(False)))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


class BitSlices:
    """The bit-sliced index of one block of integer vectors (rows x dimensions)."""

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.low = vectors.min(axis=0)
        above = vectors - self.low
        self.bits = max(1, int(above.max()).bit_length())
        padded = np.zeros((-(-self.rows // 64) * 64, vectors.shape[1]), dtype=np.int64)
        padded[: self.rows] = above
        digits = (padded.T[:, None, :] >> np.arange(self.bits)[None, :, None] & 1).astype(np.uint8)
        # slices[dimension, digit] is a bitmap over the rows.
        self.slices = np.packbits(digits, axis=-1, bitorder="little").view(np.uint64)
        self.all = self.bitmap(np.ones(self.rows, dtype=bool))

    def bitmap(self, rows: np.ndarray) -> np.ndarray:
        flags = np.zeros(self.slices.shape[-1] * 64, dtype=np.uint8)
        flags[: self.rows] = rows
        return np.packbits(flags, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Inner products with a query as slices, lowest first, and what to add to each."""
        # A negative factor multiplies the complement, which leaves only sums of positives.
        top = (1 << self.bits) - 1
        shift = int(query @ self.low) + top * int(query[query < 0].sum())
        factors = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        levels: dict[int, list[np.ndarray]] = {}
        for digit in range(int(factors.max()).bit_length()):
            chosen = signed[(factors >> digit & 1).astype(bool)]
            for b in range(self.bits):
                levels.setdefault(digit + b, []).append(chosen[:, b])
        out, level = [], 0
        while levels:
            stack = np.concatenate(levels.pop(level, [np.zeros((0, len(self.all)), np.uint64)]))
            while len(stack) > 1:
                # Full adders: three bitmaps of one weight become one, and one of double weight.
                n = len(stack) // 3 * 3 or 2
                a, b = stack[0 : n : 3 if n > 2 else 2], stack[1 : n : 3 if n > 2 else 2]
                c = stack[2:n:3] if n > 2 else np.zeros_like(a)
                half = a ^ b
                levels.setdefault(level + 1, []).append(a & b | half & c)
                stack = np.concatenate([half ^ c, stack[n:]])
            out.append(stack[0] if len(stack) else np.zeros_like(self.all))
            level += 1
        return out, shift

    def best(self, slices: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k highest sums among allowed rows, ties to the front rows."""
        sure, level = np.zeros_like(allowed), allowed
        for bits in reversed(slices):
            high = level & bits
            if int(np.bitwise_count(sure | high).sum()) > k:
                level = high
            else:
                sure, level = sure | high, level & ~bits
        certain = self._positions(sure)
        return np.concatenate([certain, self._positions(level)[: k - len(certain)]])

    def _positions(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def values_at(slices: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The numbers that slices hold for some rows."""
    word, bit = rows // 64, (rows % 64).astype(np.uint64)
    return sum(((s[word] >> bit & np.uint64(1)).astype(np.int64) << i for i, s in enumerate(slices)), np.zeros(len(rows), np.int64))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, repeated rows once, and their vectors padded with zeros."""
    ids = table["id"].to_numpy()
    vectors = np.zeros((len(ids), width), dtype=np.int64)
    for row, values in enumerate(table["q"].to_pylist()):
        vectors[row, : len(values)] = values
    both = np.unique(np.column_stack([ids, vectors]), axis=0)
    return both[:, 0], both[:, 1:]


def search_block(candidates: pa.Table, queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of one block for each query of another."""
    if not candidates.num_rows or not queries.num_rows:
        return
    width = max(1, *(len(v) for t in (candidates, queries) for v in t["q"].to_pylist()))
    ids, vectors = _matrix(candidates, width)
    index = BitSlices(vectors)
    found: list[np.ndarray] = []
    for query_id, query in zip(*_matrix(queries, width)):
        slices, shift = index.scores(query)
        at = np.searchsorted(ids, [query_id, query_id + 1])
        others = index.all
        if at[0] < at[1]:
            others = index.bitmap(ids != query_id)
        rows = index.best(slices, others, k)
        found.append(np.column_stack([np.full(len(rows), query_id), ids[rows], values_at(slices, rows) + shift]))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], schema=FOUND)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query row the k rows with the highest inner products.

    ``vectors`` has ``id`` and ``q`` (array of long).  Null ids or vectors take no part,
    rows repeating an id and vector count once, a row never finds its own id, shorter
    vectors count as padded with zeros.  Returns query_id, rank, vec_id and score; a
    query with fewer than k others has fewer rows.
    """
    known = vectors.where("id is not null and q is not null")
    total = known.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = (max(1, -(-n // block_rows)) for n in total)

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    candidates = known.select("id", "q", own, spread(query_blocks).alias("queries"))
    asked = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("queries")
    queries = known.where(is_query).select("id", "q", asked, spread(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(search_block(left, right, k), schema=FOUND)

    keys = ["block", "queries"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), quantised("embedding").alias("q"))
    return top_k(vectors, F.col("id") % 100 == 0)
