"""Links and groups against brute force."""

from __future__ import annotations

import numpy as np

from shopflow.llm import embedding_dedup


def brute(vectors: dict[int, np.ndarray]):
    ids = sorted(vectors)
    x = embedding_dedup.unit(np.stack([vectors[i] for i in ids]))
    near = x @ x.T >= 0.9
    root = np.arange(len(ids))
    for _ in ids:
        root = np.where(near, root[None, :], len(ids)).min(axis=1)
    return {i: (int(near[k].sum()) - 1, ids[root[k]]) for k, i in enumerate(ids)}, near


def test_groups_copies_and_odd_rows(spark, scratch_dir):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    vectors = {i: centres[i % 60] * rng.uniform(0.5, 2) + rng.normal(size=32) * 0.05 for i in range(1500)}
    vectors |= {i: centres[3] for i in range(2000, 3300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None, 1.0]), (9004, [])]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>").repartition(4)
    out = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame, scratch_dir + "/a").collect()}
    expected, _ = brute(vectors)
    assert len(out) == len(vectors) + len(odd)
    for i, (n, component) in expected.items():
        assert (out[i].component_id, out[i].kept) == (component, component == i)
        assert out[i].n_links == n
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i, _ in odd)


def test_recall_right_at_the_threshold(spark, scratch_dir):
    rng = np.random.default_rng(5)
    first = embedding_dedup.unit(rng.normal(size=(2000, 64)))
    aside = rng.normal(size=(2000, 64))
    aside = embedding_dedup.unit(aside - (aside * first).sum(1, keepdims=True) * first)
    second = 0.901 * first + np.sqrt(1 - 0.901**2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    out = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scratch_dir + "/b")
    assert out.where("n_links = 1").count() >= 0.9 * len(rows)


def test_near_vectors_share_keys_despite_a_large_common_mean(spark):
    rng = np.random.default_rng(6)
    mean = embedding_dedup.unit(rng.normal(size=(1, 64))) * np.sqrt(0.7)
    first = rng.normal(size=(2000, 64))
    second = 0.68 * first + np.sqrt(1 - 0.68**2) * rng.normal(size=(2000, 64))
    x = embedding_dedup.unit(mean + np.sqrt(0.3 / 64) * np.concatenate([first, second]))
    frame = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "node long, n_rows long, vector array<double>")
    bits, tables = embedding_dedup.table_plan(len(x), 64)
    keys = {r.node: np.array(r["keys"]) for r in embedding_dedup.with_keys(frame, bits, tables, 64).collect()}
    near = [i for i in range(2000) if x[i] @ x[i + 2000] >= 0.9]
    assert len(near) > 500
    assert np.mean([(keys[i] == keys[i + 2000]).any() for i in near]) >= embedding_dedup.FOUND


def test_empty_table(spark, scratch_dir):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicates(frame, scratch_dir + "/c").count() == 0


def test_query_over_the_table(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    expected, _ = brute({r.vec_id: np.array(r.embedding, dtype=float) for r in table})
    out = embedding_dedup.vector_groups(spark, medium).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == expected
