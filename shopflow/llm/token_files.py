"""Token ids of a corpus in compact binary files, in document order.

A file holds the ids of consecutive documents as fixed-size blocks.  Each block is
transposed into byte planes (all lowest bytes, then all second bytes, ...), because
the high bytes of neighbouring ids repeat far more than whole ids do, and each plane
is compressed with zstandard on its own.  The index at the end of the file lists the
blocks with the sizes of their planes, and the documents with their lengths, so any
document can be read without unpacking the blocks before it.

Layout: magic, blocks, document index, block index (both Arrow streams), then the two
index sizes and the magic again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.chunks import ChunkCache
from shopflow.llm.shared_files import create_file, one_task_each, open_file
from shopflow.llm.worker_cache import worker_cache
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 18
MAGIC = b"IDPLANE1"
_TRAILER = struct.Struct("<QQ8s")
# Characters handed to the tokenizer library at once.
_CALL_CHARS = 500_000

FILES = "shard long, file string, documents long, ids long"


class _Encoder:
    """Encodes strings with the tokenizers library; lives as long as its worker process."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._lengths[i] = len(token)  # one character stands for one byte
        self.texts = ChunkCache(self._encode_strings)

    def _ids(self, text: str) -> np.ndarray:
        # The fast form leaves out the offsets, which nothing here needs.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        """Ids of each string; strings that start with a blank share calls.

        Such strings split at their first blank anyway, so they are encoded as one text
        whose ids are dealt back by their lengths in bytes.
        """
        out: list[bytes] = [b""] * len(strings)
        shared, size = [], 0
        for i, text in enumerate(strings):
            if len(text) > 1 and text[0] == " " and not text[1].isspace():
                shared.append(i)
                size += len(text)
                if size > _CALL_CHARS:
                    self._encode_shared(strings, shared, out)
                    shared, size = [], 0
            elif text:
                out[i] = self._ids(text).tobytes()
        if shared:
            self._encode_shared(strings, shared, out)
        return out

    def _encode_shared(self, strings: list[str], chosen: list[int], out: list[bytes]) -> None:
        ids = self._ids("".join([strings[i] for i in chosen]))
        ends = np.cumsum([len(strings[i].encode()) for i in chosen])
        cuts = np.searchsorted(np.cumsum(self._lengths[ids]), ends, side="left") + 1
        packed, start = ids.tobytes(), 0
        for i, cut in zip(chosen, cuts.tolist()):
            out[i] = packed[4 * start : 4 * cut]
            start = cut


def pack_block(ids: bytes) -> list[bytes]:
    """Compressed byte planes of packed 32-bit ids, lowest bytes first."""
    planes = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4).T
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [squeeze(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def unpack_block(planes: list[bytes]) -> bytes:
    grow = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(grow(p), dtype=np.uint8) for p in planes], axis=1).tobytes()


class TokenFileWriter:
    """Appends documents to one open file; ``close`` writes the index."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self._out, self._size = out, 4 * block_ids
        self._pending = bytearray()
        self._docs: list[tuple[int | None, int]] = []
        self._blocks: list[list[int]] = []
        self.ids = 0
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append((doc_id, len(ids) // 4))
        self.ids += len(ids) // 4
        self._pending += ids
        while len(self._pending) >= self._size:
            self._flush(bytes(self._pending[: self._size]))
            del self._pending[: self._size]

    def _flush(self, ids: bytes) -> None:
        planes = pack_block(ids)
        self._blocks.append([len(ids) // 4, *map(len, planes)])
        for plane in planes:
            self._out.write(plane)

    def close(self) -> int:
        """Write what is left and the index; returns the number of documents."""
        if self._pending:
            self._flush(bytes(self._pending))
        doc_ids, lengths = zip(*self._docs) if self._docs else ((), ())
        parts = [
            _arrow_stream(doc_id=pa.array(doc_ids, pa.int64()), ids=pa.array(lengths, pa.int64())),
            _arrow_stream(planes=pa.array(self._blocks, pa.list_(pa.int64()))),
        ]
        for part in parts:
            self._out.write(part)
        self._out.write(_TRAILER.pack(len(parts[0]), len(parts[1]), MAGIC))
        return len(self._docs)


def _arrow_stream(**columns: pa.Array) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def read_token_file(source) -> Iterator[tuple[int | None, bytes]]:
    """Each document of an open file with its packed ids, block by block."""
    end = source.size() - _TRAILER.size
    source.seek(end)
    docs_size, blocks_size, magic = _TRAILER.unpack(source.read(_TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a complete token file")
    source.seek(end - docs_size - blocks_size)
    docs = pa.ipc.open_stream(source.read(docs_size)).read_all()
    blocks = pa.ipc.open_stream(source.read(blocks_size)).read_all()["planes"].to_pylist()
    source.seek(len(MAGIC))
    held, at, following = b"", 0, iter(blocks)
    for doc_id, n in zip(docs["doc_id"].to_pylist(), docs["ids"].to_pylist()):
        parts, missing = [], 4 * n
        while missing:
            if at == len(held):
                held, at = unpack_block([source.read(size) for size in next(following)[1:]]), 0
            parts.append(held[at : at + missing])
            at += len(parts[-1])
            missing -= len(parts[-1])
        yield doc_id, b"".join(parts)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending doc_id order.

    Every document's ids are followed by ``end_id``; null texts count as empty, rows
    that repeat a doc_id stand side by side, and null doc_ids come first.  Returns the
    list of files, in order, which is stored beside them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, end = worker_cache(_Encoder, definition).texts.encode, struct.pack("<I", end_id)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with create_file(folder, ".ids") as (uri, out):
            writer = TokenFileWriter(out)
            batch = first
            while batch is not None:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    writer.add(doc_id, run(text.as_py() or "") + end)
                batch = next(batches, None)
            n = writer.close()
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": uri, "documents": n, "ids": writer.ids}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    spark = docs.sparkSession
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents as stored: doc_id, ``start`` (ids of all documents before it) and packed ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as source:
                    yield from _document_batches(source, row["start"])

    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row per file, so this running total is over a short list.
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return one_task_each(placed).mapInArrow(read, "doc_id long, start long, ids binary")


def _document_batches(source, start: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    rows: list[tuple] = []
    size = 0
    for doc_id, ids in read_token_file(source):
        rows.append((doc_id, start, ids))
        start += len(ids) // 4
        size += len(ids) + 64
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    files = write_token_files(read_table(spark, tables_dir, "documents"), definition, new_run_dir(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
