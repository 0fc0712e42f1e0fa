"""Token files: exact round trip, order, checksums and odd rows."""

from __future__ import annotations

import io
import os
import random
import struct
import zlib

import pyarrow as pa
from tokenizers import Tokenizer

from shopflow.llm import token_files


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def expected(texts):
    library = Tokenizer.from_str(definition())
    return [struct.pack(f"<{len(i) + 1}I", *i, 2) for i in (library.encode(t, add_special_tokens=False).ids for t in texts)]


def test_file_round_trip_over_several_blocks():
    rng = random.Random(3)
    docs = [(i, struct.pack(f"<{n}I", *rng.choices(range(50_257), k=n))) for i, n in enumerate([5, 0, 40, 1, 16, 100])]
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, block_ids=16)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    assert list(token_files.read_token_file(pa.BufferReader(sink.getvalue()))) == docs


def test_ids_order_and_odd_rows(spark, scratch_dir):
    rng = random.Random(4)
    # Made-up texts with odd white space and very different lengths.
    texts = ["", None, "a  b", "x" * 20_000, "word " * 30_000, " \n a"]
    texts += ["".join(rng.choices(" \n\tab'sé1!数 ", k=rng.randint(1, 60))) for _ in range(300)]
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs + [docs[5], (None, "n")], "doc_id long, text string").repartition(5)
    files = token_files.write_token_files(frame, definition(), scratch_dir + "/a")
    out = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    ordered = sorted(docs + [docs[5], (None, "n")], key=lambda d: -1 if d[0] is None else d[0])
    assert [r.doc_id for r in out] == [d[0] for d in ordered]
    assert [bytes(r.ids) for r in out] == expected([d[1] or "" for d in ordered])
    assert all(b.start == a.start + len(a.ids) // 4 for a, b in zip(out, out[1:]))


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(token_files.write_token_files(docs, definition(), scratch_dir + "/b")).count() == 0


def test_query_over_the_table(spark, small):
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{small}/documents.parquet").collect())
    out = {r.doc_id: r for r in token_files.token_file_index(spark, small).collect()}
    start = 0
    for (doc_id, _), ids in zip(docs, expected([t for _, t in docs])):
        assert (out[doc_id].start, out[doc_id].n_tokens, out[doc_id].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
