"""Strict spans against the plain patterns, and what the boosted trees add."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from shopflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_strict_spans_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    # Made-up strings of the characters that the formats are built from, and of their parts.
    texts = ["".join(rng.choices("a.@-_+ 0123456789() 🙂\n", k=rng.randint(0, 80))) for _ in range(3000)]
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "a@b.co", "_x@d.com", "1.2.3.4", ".5.6", "300.1.1.1", "+1 (555) 010-9999", " ", "7", "-", "é", "@", "."]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += ["9" * 50_000, "a" * 50_000 + "@", "a@b.co " * 3000, "1." * 20_000, "x.y" * 5_000 + "@" + "a." * 9_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(8)
    out = docs.select("doc_id", personal_data._listed(personal_data.strict_spans(F.col("text"))).alias("s")).collect()
    for r in out:
        assert r.s == ",".join(plain_spans(texts[r.doc_id])), repr(texts[r.doc_id][:200])


def test_trees_add_spans_that_look_like_confirmed_ones(spark):
    rng = random.Random(7)

    def number():
        return f"({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"

    # Made-up texts: numbers after a cue are phone numbers, mostly with a country code; bare ones are not.
    rows = [(i, f"please call: +1 {number()} today") for i in range(900)]
    rows += [(1000 + i, f"part {rng.randint(10**7, 10**9)} of the list") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit(docs)
    assert model.trees and 3 in model.thresholds
    texts = ["please call: +1 (555) 123-4567 now", "part 55512345 of the list", None, "", "call a@b.co"]
    odd = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in personal_data.redact(odd, model).collect()}
    assert [out[i].text for i in range(5)] == ["please call: <phone> now", texts[1], None, "", "call <email>"]
    assert all(r.spans == "kept" for r in out.values())


def test_a_kind_that_is_rare_among_the_candidates_is_learned(spark):
    # Made-up texts: one address each among a hundred dates.
    dates = " ".join(f"20{i:02d}-0{1 + i % 9}-1{i % 10}," for i in range(100))
    docs = spark.createDataFrame([(i, f"{dates} write to name{i}@host{i % 7}.org today") for i in range(300)], "doc_id long, text string")
    model = personal_data.fit(docs)
    assert 0 in model.thresholds
    odd = spark.createDataFrame([(1, "write to name [at] host [dot] org today")], "doc_id long, text string")
    assert personal_data.redact(odd, model).first().text == "write to <email> today"


def test_redaction_of_thousands_of_spans(spark):
    """Made-up numbers and addresses, some overlapping, in texts much longer than the pieces they are cut from."""
    rng = random.Random(8)
    parts = ["+1 (555) 010-9999", "4111 1111 1111 1111", "+4111 1111 1111 1111", "a@b.co", "🙂é", "word " * 300, "7.7.7.7", ", "]
    texts = ["; ".join(rng.choices(parts, k=n)) for n in (1, 5, 50, 500)] + ["+1 (555) 010-9999; " * 20_000, "🙂" * 1024 + "a@b.co", "a@b.co" + "x " * 509]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for r in personal_data.redact(docs, personal_data.SpanModel()).collect():
        text, expected, at = texts[r.doc_id], [], 0
        for start, end, kind in sorted((int(a), int(b), list(PLAIN).index(k)) for k, a, b in (s.split(":") for s in plain_spans(text))):
            if start >= at:
                expected += [text[at:start], f"<{list(PLAIN)[kind]}>"]
            at = max(at, end)
        assert r.text == "".join(expected) + text[at:]


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.fit(docs) == personal_data.SpanModel()
    assert personal_data.redact(docs, personal_data.SpanModel()).count() == 0


def test_query_over_the_table(spark, medium):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    out = personal_data.personal_data(spark, medium).collect()
    assert len(out) == len(texts)
    for r in out:
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
        assert set(spans) <= set(r.spans.split(",")) | {""}
