"""Bit-sliced search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import bit_sliced


def brute(vectors: dict[int, np.ndarray], queries, k):
    out = []
    for q in queries:
        scored = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_against_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, size=5) * int(rng.integers(1, 90)) for i in range(700)}
    vectors |= {i: vectors[0] for i in range(700, 760)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    frame = spark.createDataFrame(rows + rows[:5] + [(None, [1]), (9999, None)], "id long, q array<long>")
    out = bit_sliced.top_k(frame, F.col("id") % 50 == 0, k=7, block_rows=100).collect()
    assert sorted(map(tuple, out)) == brute(vectors, range(0, 760, 50), 7)


def test_few_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [0, 0])], "id long, q array<long>")
    out = bit_sliced.top_k(frame, F.col("id") == 0).collect()
    assert sorted(map(tuple, out)) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert bit_sliced.top_k(frame.limit(0), F.col("id") == 0).count() == 0


def test_quantised(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([1.0, None],), (None,), ([float("inf")],), ([],)]
    out = spark.createDataFrame(rows, "e array<float>").select(bit_sliced.quantised("e").alias("q")).collect()
    assert [r.q for r in out] == [[512, -1], None, None, None, None, []]


def test_query_over_the_table(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, dtype=float)).astype(int) for r in table}
    out = bit_sliced.nearest_vectors(spark, medium).collect()
    assert sorted(map(tuple, out)) == brute(vectors, [i for i in vectors if i % 100 == 0], 10)
