"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import hard_negatives


def brute(rows, anchors):
    """``rows`` maps an id to its label and vector."""
    out = []
    for a in anchors:
        label, q = rows[a]
        scored = sorted((-int(np.dot(q, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def mine(spark, rows, folder, every=20):
    frame = spark.createDataFrame(rows, "id long, label long, q array<long>").repartition(3)
    return sorted(map(tuple, hard_negatives.mine(frame, F.col("id") % every == 0, folder).collect()))


def clusters(seed, n, width, spread, lengths):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, width))
    vectors *= (rng.choice(lengths, n) / np.linalg.norm(vectors, axis=1))[:, None]
    return {i: (int(rng.integers(0, 4)), v) for i, v in enumerate(np.floor(vectors).astype(int))}


def test_clusters_with_many_lengths(spark, scratch_dir):
    rows = clusters(1, 4000, 16, 0.2, [3, 50, 250, 256, 1000])
    got = mine(spark, [(i, label, v.tolist()) for i, (label, v) in rows.items()], scratch_dir + "/a")
    expected = brute(rows, range(0, 4000, 20))
    assert got == expected and len(got) > 1000


def test_ranges_leave_few_candidates_and_lose_none():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(size=(5000, 8))).astype(np.int64)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths)
    bucket = hard_negatives.Bucket(np.arange(5000), vectors[order], lengths[order])
    cosines = (vectors[order] / lengths[order, None]) @ (vectors[0] / lengths[0])
    direction = vectors[0] / lengths[0]
    left = bucket.candidates(direction, np.argsort(-abs(direction))[:4], 0.9)
    assert set(np.flatnonzero(cosines >= 0.9)) <= set(left) and len(left) < 500


def test_ties_large_values_and_odd_rows(spark, scratch_dir):
    rows = {i: (i % 3, [2, 1]) for i in range(300)} | {i: (1, [2_000_000_000, i]) for i in range(300, 305)}
    listed = [(i, label, v) for i, (label, v) in rows.items()]
    odd = [(None, 1, [1, 1]), (901, None, [1, 1]), (902, 1, None), (903, 1, [1, None]), (904, 1, [2**40, 0]),
           (905, 2, []), (5, 2, [2, 1]), (906, 0, [7])]
    got = mine(spark, listed + odd, scratch_dir + "/a")
    assert got == brute(rows | {905: (2, [0, 0]), 906: (0, [7, 0])}, range(0, 301, 20))


def test_no_rows_and_one_label(spark, scratch_dir):
    assert mine(spark, [], scratch_dir + "/a") == []
    assert mine(spark, [(i, 1, [i, 1]) for i in range(50)], scratch_dir + "/b") == []


def test_query_over_the_table(spark, medium):
    rows = {}
    for r in spark.read.parquet(f"{medium}/embeddings.parquet").collect():
        label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
        rows[r.vec_id] = (label, np.floor(256 * np.array(r.embedding, dtype=float)).astype(int))
    out = hard_negatives.mined_negatives(spark, medium).collect()
    assert sorted(map(tuple, out)) == brute(rows, [i for i in rows if i % 100 == 0])
