"""Ids against the reference library, and exact round trips."""

from __future__ import annotations

import os
import random
import struct
from hashlib import sha256

import tiktoken

from shopflow.llm import byte_bpe

# Made-up texts: odd white space, contractions, scripts, control characters, long runs.
TEXTS = [
    "", " ", "  ", "   a", "a   ", "a  b", "a \n b", "a\n\n b\n", "\t\tx \t y", "I'll say it's 'fine' 's",
    "don't  stop", "héllo wörld ñandú", "数据 テスト мир 🙂🙂", "\x00\x1c\x1d \x85   　x",
    "1234567890 12.5e3 ½ ²", "x" * 30_000, " " * 5_000 + "end", "the " * 20_000, "<|endoftext|> text",
]


def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def rows(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    return {r.doc_id: r for r in byte_bpe.round_trip(docs, byte_bpe.load_model()).collect()}


def test_ids_equal_the_library_and_decode_exactly(spark):
    rng = random.Random(5)
    mixed = ["".join(rng.choices(" \n\tab'sé1!数 ", k=rng.randint(1, 60))) for _ in range(600)]
    texts, known = TEXTS + mixed, library()
    out = rows(spark, texts)
    for i, text in enumerate(texts):
        assert memoryview(bytes(out[i].ids)).cast("I").tolist() == known.encode_ordinary(text), repr(text[:80])
        assert out[i].exact and out[i].decoded_sha256 == sha256(text.encode()).hexdigest()


def test_every_vocabulary_entry_keeps_its_id():
    model = byte_bpe.load_model()
    run = byte_bpe._Encoder(model)
    known = library()
    for token in run.tokens[:2000] + run.tokens[-2000:]:
        text = token.decode("utf-8", errors="ignore")
        assert memoryview(run.texts.encode(text)).cast("I").tolist() == known.encode_ordinary(text)


def test_null_text_repeated_rows_and_empty_table(spark):
    assert bytes(rows(spark, [None])[0].ids) == b""
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    model = byte_bpe.load_model()
    assert byte_bpe.round_trip(docs, model).count() == 3
    assert byte_bpe.round_trip(docs.limit(0), model).count() == 0


def test_query_over_the_table(spark, small):
    known = library()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    out = byte_bpe.encoded_documents(spark, small).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = known.encode_ordinary(texts[r.doc_id])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(packed).hexdigest())
        assert r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()
