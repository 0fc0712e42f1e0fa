"""The mixed estimates against a direct recursion, and the baseline against plain counts."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import lm_scoring


def test_every_context_gives_a_distribution():
    text = "abab abba cabbage " * 5
    keys, counts = np.unique(lm_scoring.contexts(text), return_counts=True)
    for context in np.unique(keys >> np.uint64(8))[:12]:
        every = context << np.uint64(8) | np.arange(256, dtype=np.uint64)
        both = np.union1d(keys, every)
        n = np.zeros(len(both))
        n[np.searchsorted(both, keys)] = counts
        logs = lm_scoring.mixed_logs(both, n)[np.searchsorted(both, every)]
        assert (10**logs).sum() == pytest.approx(1)


def test_mixture_equals_a_direct_recursion(monkeypatch):
    monkeypatch.setattr(lm_scoring, "DEPTH", 4)
    text = "abracadabra abracadabra bar cab "
    counted = Counter(lm_scoring.contexts(text).tolist())

    def rows(depth, context, bits, digit):
        """Zeros and ones counted after a context for one binary decision."""
        out = [0, 0]
        for key, n in counted.items():
            same = key >> 8 * (lm_scoring.DEPTH - depth + 1) == context
            if same and (key & 255) >> (8 - digit) == bits:
                out[key >> (7 - digit) & 1] += n
        return out

    def weighted(depth, context, bits, digit):
        zeros, ones = rows(depth, context, bits, digit)
        single = math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.pi / math.gamma(zeros + ones + 1)
        if depth == lm_scoring.DEPTH:
            return single, single, 1
        deeper = math.prod(weighted(depth + 1, context << 8 | c, bits, digit)[0] for c in set(text.encode()) | {0})
        return (single + deeper) / 2, single, deeper

    def chance(depth, context, bits, digit, bit):
        counts = rows(depth, context >> 8 * (lm_scoring.DEPTH - depth), bits, digit)
        estimate = (counts[bit] + 0.5) / (sum(counts) + 1)
        if depth == lm_scoring.DEPTH or not sum(rows(depth + 1, context >> 8 * (lm_scoring.DEPTH - depth - 1), bits, digit)):
            return estimate
        _, single, deeper = weighted(depth, context >> 8 * (lm_scoring.DEPTH - depth), bits, digit)
        return (single * estimate + deeper * chance(depth + 1, context, bits, digit, bit)) / (single + deeper)

    keys = np.array(sorted(counted), np.uint64)
    logs = lm_scoring.mixed_logs(keys, np.array([counted[k] for k in keys.tolist()]))
    for key, log in list(zip(keys.tolist(), logs))[::3]:
        byte = key & 255
        direct = math.prod(chance(0, key >> 8, byte >> (8 - d), d, byte >> (7 - d) & 1) for d in range(8))
        assert 10**log == pytest.approx(direct)


def check_baseline(out, docs):
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in docs}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, ws in words.items() if not held_out[i] for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    assert len(out) == len(docs)
    for r in out:
        ws = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(ws), n)
        assert r.n_known == sum(counts[w] > 0 for w in ws)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in ws))


def test_odd_rows_in_several_chunks(spark, scratch_dir):
    docs = [(i, f"Some words {i % 9} and more words") for i in range(200)] + [(300, None), (301, ""), (302, "é\n" * 5000)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    out = lm_scoring.score_documents(frame, scratch_dir + "/a", chunk_bytes=2000).collect()
    check_baseline(out, docs)
    whole = {r.doc_id: r.score for r in lm_scoring.score_documents(frame, scratch_dir + "/b").collect()}
    assert {r.doc_id: r.score for r in out} == pytest.approx(whole)
    assert lm_scoring.score_documents(frame.limit(0), scratch_dir + "/c").count() == 0


def test_memory_of_a_part_does_not_follow_the_number_of_chunks():
    keys = np.arange(50_000, dtype=np.uint64) * np.uint64(7)
    row = {"kind": lm_scoring.BYTE, "part": 3, "keys": keys.tobytes(), "counts": np.ones(len(keys), "<i4").tobytes()}
    chunks = 600
    sent = (pa.RecordBatch.from_pylist([{"chunk": i, **row}], schema=lm_scoring.PACKED) for i in range(chunks))
    expected = lm_scoring.mixed_logs(keys, np.full(len(keys), chunks)).astype("<f4").tobytes()
    tracemalloc.start()
    try:
        answered = 0
        for batch in lm_scoring._answered(sent):
            assert all(c.as_py() == expected for c in batch["counts"])
            answered += batch.num_rows
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert answered == chunks
    assert peak < chunks * len(keys) * 12 / 2


def test_query_predicts_held_out_text(spark, data_dir):
    folder = data_dir + "/sf0.1"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    out = lm_scoring.document_scores(spark, folder).collect()
    check_baseline(out, docs)
    held_out = [r for r in out if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert np.median([r.bits_per_byte for r in held_out]) < 3.5


def test_parts_with_the_sums_of_all_answer_like_the_whole_tree():
    keys, counts = np.unique(lm_scoring.contexts("a cab, a cabbage; zebras and a bazaar " * 3), return_counts=True)
    counts[::5] = 0
    group = keys >> np.uint64(8 * (lm_scoring.DEPTH - lm_scoring.SHARED + 1)) & np.uint64(1) == 1
    parts = [(keys[chosen], counts[chosen]) for chosen in (group, ~group)]
    short = lm_scoring.short_contexts(sum(lm_scoring.short_sums(*part) for part in parts))
    logs = np.zeros(len(keys))
    for chosen, part in zip((group, ~group), parts):
        logs[chosen] = lm_scoring.mixed_logs(*part, short)
    assert logs == pytest.approx(lm_scoring.mixed_logs(keys, counts))


def test_contexts_are_sent_in_few_bytes():
    text = " ".join(f"number {i} of {i * i}" for i in range(5000))
    raw = np.unique(lm_scoring.contexts(text)).tobytes()
    packed = lm_scoring._tight(raw, 8)
    assert lm_scoring._loose(packed, 8) == raw
    assert len(packed) < len(raw) / 3
