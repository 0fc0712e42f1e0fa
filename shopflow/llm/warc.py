"""Web archives: write pages as WARC records, read them back, and order all captures.

Pages are written as compressed WARC files, one record each.  A payload that another
page already carries is stored once; the other records are revisits that refer to it.

Reading a file back gives its index: one entry per record, sorted by URL key and
capture time.  Those sorted runs are merged by an external merge: Spark deals their
entries out by key range, and within a range a loser tree merges the runs, comparing
each new entry only with the losers on its path.  Together the ranges hold the capture
history of every URL in one global order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.shared_files import create_file, one_task_each, open_file
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

# Payloads shorter than this are always stored in full.
LEAST_SHARED = 100
FILE_BYTES = 1 << 30
RECORD = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = dt.datetime(1970, 1, 1)

ENTRY = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("warc_file", pa.string()),
        ("record_offset", pa.int64()),
    ]
)
ENTRIES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, warc_file string, record_offset long"
)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then the path in lower case.

    Scheme, port, user and a leading ``www.`` are left out, so captures of one page
    stand together; a URL without a host keeps its own text.
    """
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url
    labels = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}){(parts.path or '/').lower()}{query.lower()}"


def _header(fields: Sequence[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def record(page_id: int | None, url: str | None, captured: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit (``refers_to`` given) leaves the payload out.

    The HTTP header states the payload's length in either case.  Characters that a URL
    must not hold, line ends above all, are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD}{'' if page_id is None else page_id}>"),
        ("WARC-Date", captured),
        ("WARC-Target-URI", quote(url or "", safe="!#$%&'()*+,/:;=?@[]~|")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<{RECORD}{refers_to}>")]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _header(fields) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(source) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an open WARC file."""
    offset, held = 0, b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        start = offset
        while not unpacker.eof:
            held = held or source.read(1 << 20)
            if not held:
                if parts:
                    raise ValueError("the last record is cut off")
                return
            parts.append(unpacker.decompress(held))
            offset += len(held) - len(unpacker.unused_data)
            held = unpacker.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield start, fields, block[: int(fields["Content-Length"])]


def _page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(rf"<{RECORD}(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def index_entry(uri: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    """What the index says of a record; a response's digest comes from its payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = stated if revisit else hashlib.sha256(payload).hexdigest()
    if digest != stated or not revisit and len(payload) != length:
        raise ValueError(f"damaged record at {offset} of {uri}")
    return (
        url_key(fields["WARC-Target-URI"]),
        fields["WARC-Date"],
        _page_of(fields["WARC-Record-ID"]),
        length,
        digest,
        fields["WARC-Type"],
        _page_of(fields.get("WARC-Refers-To")),
        uri,
        offset,
    )


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


class LoserTree:
    """Merges sorted runs; each step replays one leaf-to-root path of earlier losers."""

    def __init__(self, runs: Sequence[Sequence[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._keys = [self._key(i) for i in range(len(runs))]
        self._losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._replay(leaf)

    def _key(self, run: int) -> tuple:
        head = self._heads[run]
        return (1,) if head is None else (0, _order(head), run)

    def _replay(self, run: int) -> None:
        """Let a run's new head climb: at each node the smaller goes on, the other stays."""
        node = (run + len(self._runs)) // 2
        while node:
            other = self._losers[node]
            if other < 0:  # still being built: wait here for the other side
                self._losers[node] = run
                return
            if self._keys[other] < self._keys[run]:
                self._losers[node], run = run, other
            node //= 2
        self._losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self._runs:
            winner = self._losers[0]
            if self._heads[winner] is None:
                return
            yield self._heads[winner]
            self._heads[winner] = next(self._runs[winner], None)
            self._keys[winner] = self._key(winner)
            self._replay(winner)


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page row and return the list of files.

    ``pages`` has page_id, url, html and, if known, captured_at (timestamp); a page without
    a capture time gets 1970-01-01.  A null html is an empty payload, a null url an empty
    one.  Of equal payloads of at least ``least_shared`` bytes the one with the smallest
    page_id is a response and the others revisit it; rows repeating that page_id are
    responses too.
    """
    spark = pages.sparkSession
    captured = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    stated = pages.select(
        "page_id",
        "url",
        F.date_format(F.coalesce(captured.cast("timestamp_ntz"), F.lit(EPOCH).cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur again matter, and they are stored so that the join below
    # has two plain sides, whose large partitions Spark can split.
    (
        stated.where(F.octet_length("payload") >= least_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .where("n > 1")
        .write.parquet(f"{folder}/shared")
    )
    shared = spark.read.parquet(f"{folder}/shared").select("digest", "first_page")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    ready = stated.join(shared, "digest", "left").select("page_id", "url", "captured", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column for column in batch.columns)))
        following = next(rows, None)
        while following is not None:
            with create_file(folder, ".warc.gz") as (uri, out):
                written = 0
                while following is not None and written < file_bytes:
                    written += out.write(record(*(value.as_py() for value in following))) or 0
                    following = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [uri]})

    ready.mapInArrow(write, "file string").write.parquet(f"{folder}/files")
    return spark.read.schema("file string").parquet(f"{folder}/files")


def index_runs(files: DataFrame) -> DataFrame:
    """Read archives back: the index entries of each file, sorted by URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                with open_file(uri) as source:
                    run = sorted((index_entry(uri, *found) for found in read_records(source)), key=_order)
                yield from _batches(run)

    return one_task_each(files).mapInArrow(read, ENTRIES)


def _batches(entries: Iterator[tuple] | Sequence[tuple], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for entry in entries:
        held.append(entry)
        if len(held) == rows:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*entries), ENTRY)], schema=ENTRY)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one global order by URL key, capture time and page.

    Entries are dealt out by range of that whole order, so a URL with very many captures
    spans several ranges.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_file: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                by_file.setdefault(entry[7], []).append(entry)
        # A run arrives in pieces that are sorted already, which makes this one pass.
        yield from _batches(LoserTree([sorted(run, key=_order) for run in by_file.values()]))

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, ENTRIES)


def capture_histories(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages under ``folder`` and return their captures in global order."""
    index_runs(write_archives(pages, folder)).write.parquet(f"{folder}/runs")
    return merge_runs(pages.sparkSession.read.schema(ENTRIES).parquet(f"{folder}/runs"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages; per page what its record holds, and where it is."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    first: list[Column | str] = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return capture_histories(pages, new_run_dir(spark, "archive")).select(*first, "url_key", "captured_at", "warc_file", "record_offset")
