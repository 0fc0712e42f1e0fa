"""The whole pipeline: columns between stages, and what each stage leaves."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_one_by_one(spark, medium, scratch_dir):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, medium).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        found = [r.doc_id for r in docs.select("doc_id").collect()]
        assert set(found) <= ids
        ids, left[name] = set(found), len(found)
        if name != "byte_bpe":
            assert docs.columns == columns
        if name in ("toxicity", "near_duplicates", "personal_data"):
            assert len(found) == len(ids)
    assert left["toxicity"] >= 800 and left["personal_data"] == left["near_duplicates"]
    assert left["byte_bpe"] == left["source_mix"]
    assert docs.where(~F.col("exact")).isEmpty()


def test_odd_rows_pass_through(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").where("not exact").isEmpty()
