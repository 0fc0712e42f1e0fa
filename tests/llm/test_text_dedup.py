"""Groups of near duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from shopflow.llm import text_dedup


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute(docs):
    """doc_id -> (set size, smallest doc_id reachable by links)."""
    sets = {i: shingle_set(t) for i, t in docs}
    by_item = {}
    for i, s in sets.items():
        for item in s:
            by_item.setdefault(item, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for item in s for j in by_item[item] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def check(out, docs):
    expected = brute(docs)
    assert len(out) == len(docs)
    for r in out:
        assert (r.n_shingles, r.component_id) == expected[r.doc_id], r
        assert r.kept == (r.doc_id == r.component_id)


def test_groups_of_gradually_changed_copies(spark, scratch_dir):
    rng = random.Random(8)
    docs = []
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 25])):
            words = [f"W{rng.randrange(500)}" if rng.random() < 0.01 else w for w in words]
            docs.append((len(docs), " ".join(words)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "a b"), (904, "A\tb"), (905, "a b c d e"), (906, "long text " * 20_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    check(text_dedup.near_duplicates(frame, scratch_dir + "/a").collect(), docs)


def test_likelihood_keeps_similar_pairs_and_drops_others():
    rng = np.random.default_rng(3)
    n, keep = 400, {}
    for share in (0.05, 0.5, 0.8, 0.95):
        sets = [rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64) for _ in range(40)]
        pairs = [(s[:n], np.concatenate([s[: int(share * n)], s[n : 2 * n - int(share * n)]])) for s in sets]
        a, b = (np.stack([text_dedup.registers(p[i]) for p in pairs]) for i in (0, 1))
        keep[share] = text_dedup.supported(a, b, np.full(40, n), np.full(40, n)).mean()
    assert keep[0.05] == 0 and keep[0.5] < 0.2 and keep[0.95] == 1


def test_one_row_of_each_group_stays(spark, scratch_dir):
    # Made-up rows: a repeated row, copies, no doc_id, no text.
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, "other", "z"), (None, "other", "z"), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = text_dedup.without_copies(docs, scratch_dir + "/b")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5]
    assert text_dedup.without_copies(docs.limit(0), scratch_dir + "/c").count() == 0


def test_texts_stay_in_place_for_a_short_list_of_copies(spark, scratch_dir, capsys):
    # Made-up texts, every tenth a copy.
    docs = spark.createDataFrame([(i, f"a b c d e {i - (i % 10 == 9)}") for i in range(200)], "doc_id long, text string")
    kept = text_dedup.without_copies(docs, scratch_dir + "/d")
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert kept.count() == 180


def test_bands_with_the_same_nodes_are_compared_once(spark):
    members = spark.createDataFrame([(1, b"a"), (1, b"b"), (2, b"b"), (2, b"a"), (3, b"a"), (3, b"c"), (4, b"a"), (4, b"b"), (4, b"c")], "band long, node binary")
    assert sorted(r.band for r in text_dedup._distinct_bands(members).collect()) == [1, 3, 4]


def test_query_over_the_table(spark, medium):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    check(text_dedup.document_groups(spark, medium).collect(), docs)
