"""Targets by hand-worked shares, copies against a plain running total."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.llm import mixing


def brute_targets(sizes: dict) -> dict:
    """Share by weight again and again until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 1000}, {"x": 5, None: 90, "b": 1, "c": 0}, {"a": 0}, {"a": 7}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    out = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert out == pytest.approx(brute_targets(sizes))


def check(docs, out):
    """Every source near its target, no document above three times its size."""
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    source = {d[0]: d[1] for d in docs}
    for r in out:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    targets = brute_targets(sizes)
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]]
        assert math.isclose(r.target, targets[source[r.doc_id]])
    for s, target in targets.items():
        assert abs(taken[s] - target) <= longest[s] + 1e-6


def test_query_over_the_table(spark, medium):
    docs = [(r.doc_id, r.source, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    out = mixing.source_mix(spark, medium).collect()
    assert sorted(r.doc_id for r in out) == sorted(d[0] for d in docs)
    words = {d[0]: len(re.findall(mixing.WORD, d[2] or "")) for d in docs}
    assert all(r.size == words[r.doc_id] for r in out)
    check(docs, out)
    assert sorted(out) == sorted(mixing.source_mix(spark, medium).collect())


def test_odd_rows(spark):
    # Made-up documents: a null source, null and empty texts, a repeated row, clashing names.
    rows = [(i, "abc"[i % 3], "w " * (i % 50), i) for i in range(400)]
    rows += [(1000, None, "one two", 1), (1001, None, None, 1), (1002, "a", "", 1), (3, "a", "w w w ", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    planned = mixing.plan_copies(docs, mixing.word_count("text")).select("doc.doc_id", "doc.source", "size", "copies")
    assert planned.count() == len(rows)
    assert planned.agg(F.max("copies"), F.min("copies")).first()[0] <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == planned.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_texts_move_once(spark, capsys):
    # Made-up documents.
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * (i % 50)) for i in range(400)], "doc_id long, source string, text string")
    planned = mixing.plan_copies(docs, mixing.word_count("text"))
    planned.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
