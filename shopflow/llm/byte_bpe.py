"""Byte-level BPE with a sentencepiece model made directly from a rank vocabulary.

Nothing is trained.  Every vocabulary entry becomes a piece whose bytes are mapped to
printable characters and whose score is its negative rank, so sentencepiece merges
the pair of lowest rank first, leftmost on ties, which is what a rank vocabulary
means.  The model normalises nothing.  Piece ids equal ranks.

Texts are split into pre-tokens by the vocabulary's pattern and each is encoded on its
own; decoding maps ids back to the bytes of their pieces, so any text survives the
round trip byte for byte.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructType

from shopflow.llm.chunks import ChunkCache
from shopflow.llm.worker_cache import worker_cache
from shopflow.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-token pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes shown as themselves; the others are moved to code points from 256 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_TO_PIECE = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_FROM_PIECE = {256 + i: b for i, b in enumerate(_HIDDEN)}

# What a worker process remembers of the chunks that it has met.
CACHE_BYTES = 64 << 20
# Bytes of texts that a worker encodes before it hands their ids on.
BYTES_AT_ONCE = 1 << 20

# Piece types of the sentencepiece model format.
_NORMAL, _UNKNOWN = 1, 2


@dataclass(frozen=True)
class BpeModel:
    """A serialised sentencepiece model, the split pattern, and pieces merging cannot reach."""

    proto: bytes
    pattern: str
    whole: tuple[tuple[str, int], ...]


def to_piece(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_TO_PIECE)


def from_piece(piece: str) -> bytes:
    return piece.translate(_FROM_PIECE).encode("latin-1")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_model(ranks: dict[bytes, int], pattern: str = PATTERN) -> BpeModel:
    """Serialise a vocabulary as a sentencepiece BPE model.

    Ranks must be 0 to n-1 and hold all 256 single bytes.  A few vocabularies have
    tokens that merging alone never produces; a pre-token equal to one of them still
    takes its id, so those are listed beside the model.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("the vocabulary must hold every single byte")
    pieces = [_piece(to_piece(t), -float(i), _NORMAL) for i, t in enumerate(tokens)]
    pieces.append(_piece("<unk>", 0.0, _UNKNOWN))
    # trainer_spec.model_type (3) = BPE (2); normalizer_spec: name "identity" (1), and no
    # dummy prefix (3), no removal of extra blanks (4), no escaping of blanks (5).
    trainer = _field(3, 2)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    proto = b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)
    merged = sentencepiece.SentencePieceProcessor(model_proto=proto).encode(
        [to_piece(t) for t in tokens], num_threads=1
    )
    whole = tuple((to_piece(t), i) for i, (t, ids) in enumerate(zip(tokens, merged)) if ids != [i])
    return BpeModel(proto, pattern, whole)


def load_model(folder: str | None = None, name: str = RANK_FILE) -> BpeModel:
    """The model of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return build_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: length-delimited bytes, a varint or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _piece(text: str, score: float, kind: int) -> bytes:
    return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))


class _Encoder:
    """Encodes strings with one model; lives as long as its worker process."""

    def __init__(self, model: BpeModel):
        self._find = regex.compile(model.pattern).findall
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        self._whole = {piece: struct.pack("<I", i) for piece, i in model.whole}
        size = self._pieces.get_piece_size() - 1
        self.tokens = [from_piece(self._pieces.id_to_piece(i)) for i in range(size)]
        self.texts = ChunkCache(self._encode_strings, CACHE_BYTES)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I")))

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        # Most chunks are one word of plain letters, which is a pre-token as it stands.
        pre_tokens = [[s] if s.isascii() and s[1:].isalpha() else self._find(s) for s in strings]
        distinct = list(set().union(*pre_tokens))
        pieces = [to_piece(p.encode()) for p in distinct]
        ids = {
            text: self._whole.get(piece) or struct.pack(f"<{len(found)}I", *found)
            for text, piece, found in zip(distinct, pieces, self._pieces.encode(pieces, num_threads=1))
        }
        return [ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found]) for found in pre_tokens]


def encode(text: Column, model: BpeModel) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers.

    A null text gives null, an empty one no ids.  No special tokens are recognised.
    """

    def ids_of(texts: pa.Array) -> pa.Array:
        run = worker_cache(_Encoder, model).texts.encode
        return pa.array([None if t is None else run(t) for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(ids_of, "binary")(text)


def decode(ids: Column, model: BpeModel) -> Column:
    """The bytes that packed ids stand for; null gives null."""

    def bytes_of(packed: pa.Array) -> pa.Array:
        run = worker_cache(_Encoder, model).decode
        return pa.array([None if p is None else run(p) for p in packed.to_pylist()], pa.binary())

    return F.arrow_udf(bytes_of, "binary")(ids)


def round_trip(docs: DataFrame, model: BpeModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Encode each document's whole text and decode the ids again, in one pass.

    Returns for every row, repeated ones included, the columns ``keep``, ``ids`` (binary),
    ``decoded_sha256`` (of the bytes that the ids decode to) and ``exact`` (they are the
    text's own).  The decoded bytes stay in the task.  A null text counts as empty.
    """
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    schema = StructType(docs.select(*keep).schema.fields).add("ids", BinaryType())
    schema = schema.add("decoded_sha256", StringType()).add("exact", BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_cache(_Encoder, model)
        for batch in batches:
            start, coded, size = 0, [], 0
            for row, text in enumerate(batch["_text"], 1):
                text = text.as_py()
                ids, own = coder.texts.encode(text), text.encode()
                decoded = coder.decode(ids)
                coded.append((ids, sha256(decoded).hexdigest(), decoded == own))
                size += len(own)
                if size > BYTES_AT_ONCE or row == batch.num_rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*coded), (pa.binary(), pa.string(), pa.bool_()))]
                    kept = batch.slice(start, row - start).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, *columns], names=schema.names)
                    start, coded, size = row, [], 0

    return rows.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's token ids and of the bytes they decode to."""
    coded = round_trip(read_table(spark, tables_dir, "documents"), load_model())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )
