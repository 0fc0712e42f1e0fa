"""Archives: exact round trip, revisits, and the merged order."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import random

from shopflow.llm import warc


def expected(pages):
    """page_id, length, digest, type and reference of every row, the plain way."""
    payloads = [(p[0], (p[2] or "").encode()) for p in pages]
    first: dict[bytes, int] = {}
    for page, payload in payloads:
        if page is not None:
            first[payload] = min(first.get(payload, page), page)
    out = []
    for page, payload in payloads:
        origin = first.get(payload) if len(payload) >= 100 else None
        revisit = origin is not None and origin != page
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", origin if revisit else None))
    return sorted(out, key=str)


def test_loser_tree_merges_runs_of_any_number_and_length():
    rng = random.Random(2)
    for k in range(12):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(9)) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(e for run in runs for e in run)


def test_records_read_back():
    made = [warc.record(i, "http://a.b/\r\nx: é", "2024-01-01T00:00:00Z", b"x\r\n\r\n" * i, "d", None) for i in range(4)]
    out = list(warc.read_records(io.BytesIO(b"".join(made))))
    assert [block.partition(b"\r\n\r\n")[2] for _, _, block in out] == [b"x\r\n\r\n" * i for i in range(4)]
    assert [offset for offset, _, _ in out] == [sum(map(len, made[:i])) for i in range(4)]
    assert "\r" not in out[0][1]["WARC-Target-URI"]


def test_url_key():
    assert warc.url_key("https://www.Shop.example.com:8080/A/b?Q=1#top") == "com,example,shop)/a/b?q=1"
    assert warc.url_key("http://example.com") == "com,example)/"
    assert [warc.url_key(u) for u in ("", "no url", "http://[bad")] == ["", "no url", "http://[bad"]


def test_histories_with_odd_rows(spark, scratch_dir):
    day = dt.datetime(2024, 1, 1)
    # Made-up pages: copies, short copies, nulls, a repeated row, several captures of one URL.
    pages = [(i, f"http://h{i % 7}.example.com/", ("long page %d " % (i % 30)) * 20, day - dt.timedelta(days=i)) for i in range(200)]
    pages += [(300 + i, None, "short", None) for i in range(3)] + [(310, "u", None, day), (None, "u", "n" * 200, day), pages[3]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, captured_at timestamp").repartition(6)
    out = warc.capture_histories(frame, scratch_dir + "/w").collect()
    assert sorted((tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in out), key=str) == expected(pages)
    keys = [(r.url_key, r.captured_at) for r in out]
    assert keys == sorted(keys)


def test_empty_table(spark, scratch_dir):
    assert warc.capture_histories(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/e").count() == 0


def test_query_over_the_table(spark, small):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{small}/pages.parquet").collect()]
    out = warc.archived_pages(spark, small).collect()
    assert sorted((tuple(r)[:5] for r in out), key=str) == expected(pages)
