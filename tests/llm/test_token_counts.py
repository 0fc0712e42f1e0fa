"""Token counts against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from shopflow.llm import token_counts
from shopflow.llm.bounded_cache import BoundedCache

# Made-up fragments: words, odd white space, strings of special tokens, characters without a piece.
FRAGMENTS = ["  ", " ", "\n", "\t", "a", "th", "e", "ing", "<s>", "</s>", "<0x0A>", "▁", "数", "据", "é", "\x00",
             "=", "....", "😀", "​", "\U0010ffff", "1", "The ", "ﬁ", "́"]


@pytest.fixture(scope="module")
def model():
    return token_counts.load_model()


@pytest.fixture(scope="module")
def library(model):
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    return lambda text: len(pieces.encode(text))


def test_random_strings(model, library):
    rng, counter = random.Random(5), token_counts.PieceCounter(model)
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30)))
        assert counter.count(text) == library(text), repr(text)


def test_long_texts_without_blanks(model, library):
    rng, counter = random.Random(6), token_counts.PieceCounter(model)
    characters = [chr(0x4E00 + i) for i in range(3000)]
    for text in ["".join(rng.choices(characters, k=600_000)), "=" * 300_001, "word " * 200_000, "ab" * 150_000 + " ab"]:
        assert counter.count(text) == library(text)


def test_rows_nulls_and_clashing_columns(spark, model, library):
    rows = [(1, "two words", 9), (1, "two words", 9), (2, None, 9), (3, "", 9), (None, "x" * 50, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = token_counts.count_tokens(docs, model, limit=1).collect()
    expected = [(i, len(t or ""), library(t or ""), library(t or "") > 1) for i, t, _ in rows]
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_query_over_the_table(spark, small, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    out = token_counts.document_token_counts(spark, small).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in out} == {
        i: (len(t.encode()), library(t), library(t) > 4096) for i, t in texts.items()
    }


def test_cache_stays_within_its_bytes():
    cache = BoundedCache(most_bytes=10_000)
    for i in range(1000):
        cache.keep({f"key {i}": i})
        assert len(cache) < 70
    cache.keep({"x" * 1000: 1})
    assert "x" * 1000 not in cache and "key 999" in cache
    cache.keep({str(i): b"x" * 100 for i in range(1000)})
    assert not cache
