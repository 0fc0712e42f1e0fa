"""The distributed hash tree against one built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from zlib import crc32

from pyspark.sql import functions as F

from shopflow.llm import hash_tree


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its siblings level by level as (left, right)."""
    siblings, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, at in enumerate(places):
            start = at - at % 3
            siblings[i].append(("".join(level[start:at]), "".join(level[at + 1 : start + 3])))
        level = [plain_hash("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        places = [at // 3 for at in places]
    return level[0], siblings


def plain_audit(rows):
    """``rows`` of (doc_id, source, leaf, found) -> the rows that an audit returns."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    trees = [(list(group)) for _, group in groupby(rows, key=lambda r: r[1])]
    built = [plain_tree([r[2] for r in tree]) for tree in trees]
    root, upper = plain_tree([subroot for subroot, _ in built])
    out = []
    for tree, (subroot, paths), further in zip(trees, built, upper):
        for (doc_id, _, leaf, found), path in zip(tree, paths):
            at = found or leaf
            for left, right in path + further:
                at = plain_hash(left + at + right)
            proof = plain_hash("".join(left + right for left, right in path + further))
            out.append((doc_id, leaf, subroot, root, proof, at, at == root))
    return sorted(out, key=str)


def audit(spark, rows, folder):
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").repartition(5)
    return sorted(map(tuple, hash_tree.audit(frame, folder).collect()), key=str)


def test_trees_of_many_sizes(spark, scratch_dir):
    sizes = {None: 1, "": 2, "a": 3, "ab": 4, "b": 2187, "é": 2188, "z": 9000}
    rows = [(7 * i % 100_003, source, plain_hash(f"{source}{i}"), plain_hash("x") if i % 5 == 0 else None)
            for source, n in sizes.items() for i in range(n)]
    assert audit(spark, rows, scratch_dir + "/a") == plain_audit(rows)


def test_more_sources_than_a_block_holds(spark, scratch_dir):
    rows = [(i, f"site {i}", plain_hash(str(i)), None) for i in range(2500)]
    assert audit(spark, rows, scratch_dir + "/a") == plain_audit(rows)


def test_one_leaf_repeated_rows_and_no_rows(spark, scratch_dir):
    one = [(1, None, plain_hash("1"), None)]
    assert audit(spark, one, scratch_dir + "/a") == plain_audit(one)
    rows = [(5, "a", plain_hash("5"), None)] * 4 + [(None, "a", plain_hash("n"), plain_hash("m"))] * 2
    assert audit(spark, rows, scratch_dir + "/b") == plain_audit(rows)
    assert audit(spark, [], scratch_dir + "/c") == []


def test_leaf_digest_tells_nulls_and_field_borders_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "c"), (1, "-", "c"), (1, "é", None)]
    out = spark.createDataFrame(rows, "a long, b string, c string").select(hash_tree.leaf_digest(["a", "b", "c"]).alias("h"))
    assert [r.h for r in out.collect()] == [plain_hash(t) for t in ["1:12:ab1:c", "1:11:a2:bc", "1:1-1:c", "1:11:-1:c", "1:12:é-"]]


def test_query_over_the_table(spark, small):
    def leaf(row, text):
        values = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows = []
    for row in spark.read.parquet(f"{small}/documents.parquet").collect():
        found = leaf(row, row.text and row.text.replace("\n", "")) if crc32(str(row.doc_id).encode()) % 2 == 0 else None
        rows.append((row.doc_id, row.source, leaf(row, row.text), found))
    out = hash_tree.tampering_report(spark, small)
    assert sorted(map(tuple, out.collect()), key=str) == plain_audit(rows)
    assert 0 < out.where(~F.col("verified")).count() < len(rows)
