"""The classifier chain: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.llm import toxicity


def made_up(n: int, seed: int):
    """Invented texts; the made-up words grublo* are offensive and make a text toxic."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(300)]
    out = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(5, 120)), i % 5 == 0
        if toxic:
            words[:: max(1, len(words) // 4)] = [f"Grublo{rng.choice(plain)}!" for _ in words[:: max(1, len(words) // 4)]]
        out.append((i, " ".join(words), int(not toxic), int(toxic)))
    return out


def frames(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int")
    return docs, labels


def test_finds_unseen_forms_of_offensive_words(spark):
    rows = made_up(900, 1)
    docs, labels = frames(spark, rows)
    chain = toxicity.labelled_chain(docs, labels.where("doc_id < 600"))
    out = docs.where("doc_id >= 600").select("doc_id", toxicity.score(F.col("text"), chain).alias("p")).collect()
    right = sum((r.p.toxic >= chain.threshold) == (r.doc_id % 5 == 0) for r in out)
    assert right >= 0.97 * len(out)


def test_odd_rows_are_kept(spark):
    docs, labels = frames(spark, made_up(300, 2))
    odd = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (None, "a", None), (1, "a b", "x"), (1, "a b", "x")], docs.schema)
    kept = toxicity.without_toxic(docs.where("doc_id % 5 > 0").union(odd), labels.union(labels).union(spark.createDataFrame([(5, None, 1)], labels.schema)))
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null or doc_id >= 1000").count() == 3


def test_memory_does_not_follow_the_rows_of_a_batch():
    ids = range(20_000)
    # Invented texts of 100 words each.
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "toxic": [0] * len(ids), "text": [" ".join(f"w{(i + j) % 999}" for j in range(100)) for i in ids]})
    tracemalloc.start()
    try:
        found = 0
        for out in toxicity._extracted(iter([batch])):
            assert out.schema.names == ["doc_id", "toxic", "found"]
            found += out.num_rows
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(ids)
    assert peak < batch.nbytes / 4


def test_fitting_takes_no_memory_here(spark):
    docs, labels = frames(spark, made_up(300, 4))
    tracemalloc.start()
    try:
        toxicity.labelled_chain(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4_000_000


def test_without_labels_or_documents(spark):
    docs, labels = frames(spark, made_up(20, 3))
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 20
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_query_finds_labelled_documents(spark, data_dir):
    folder = data_dir + "/sf0.1"
    out = toxicity.toxic_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("toxic", "stated")
    both = out.join(labels, "doc_id").groupBy("stated", "toxic").count().collect()
    n = {(r.stated, r.toxic): r["count"] for r in both}
    assert n[1, True] >= 0.95 * (n[1, True] + n.get((1, False), 0))
    assert n.get((0, True), 0) <= 0.01 * n[0, False]
