"""Count the tokens of texts under a sentencepiece BPE model without making any ids.

A text starts as one symbol per character, kept in a linked list.  The adjacent pair of
lowest rank is merged first, leftmost on ties; a heap hands out the pairs, and each merge
offers the two pairs that it creates.  The count is the number of symbols at the start less
the number of merges.  Characters without a piece of their own stand for their UTF-8 bytes.

Two neighbouring characters that stand side by side in no piece are never merged, so a text
is cut between them and each part is counted on its own.  Short parts repeat all the time
and are remembered; the rest of a text, however long, costs time in proportion to n log n.
"""

from __future__ import annotations

import heapq
import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bounded_cache import BoundedCache
from shopflow.llm.worker_cache import worker_cache
from shopflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# The longest text, in tokens, that later steps take in one piece.
TOKEN_LIMIT = 4096
CACHE_BYTES = 96 << 20
# Characters of a long text that are cut into parts at once.
WINDOW_CHARS = 1 << 18
# Marks the cuts.  Where a text holds this noncharacter itself, its neighbour, which has as
# many bytes, stands in for it.
CUT = "\U0010ffff"


@dataclass(frozen=True)
class PieceModel:
    """A serialised sentencepiece BPE model with byte fallback."""

    proto: bytes


def load_model(folder: str | None = None, name: str = MODEL_FILE) -> PieceModel:
    """Read a model file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return PieceModel(f.read())


class _Counts(BoundedCache):
    """Token counts of parts of texts, worked out when first asked for."""

    def __init__(self, count):
        super().__init__(CACHE_BYTES)
        self._count = count

    def __missing__(self, part: str) -> int:
        n = self._count(part)
        self.keep({part: n})
        return n


class PieceCounter:
    """Counts tokens with one model; lives as long as its worker process."""

    def __init__(self, model: PieceModel):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        size = pieces.get_piece_size()
        if sum(map(pieces.is_byte, range(size))) != 256 or any(map(pieces.is_unused, range(size))):
            raise ValueError("the model must have a piece for each byte and no unused pieces")
        # Pieces of equal score have equal rank: the leftmost of them merges first.
        self._ranks = {
            pieces.id_to_piece(i): -pieces.get_score(i)
            for i in range(size)
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))
        }
        pairs = {pair for piece in self._ranks for pair in zip(piece, piece[1:])}
        chars = sorted({char for pair in pairs for char in pair})
        if not all(char in self._ranks for char in chars):
            raise ValueError("every character of a longer piece must be a piece")
        # Row and column 0 stand for all characters that no longer piece has.
        place = {char: i for i, char in enumerate(chars, 1)}
        self._place = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
        self._place[[ord(char) for char in chars]] = np.arange(1, len(chars) + 1)
        self._side_by_side = np.zeros((len(chars) + 1, len(chars) + 1), dtype=bool)
        for left, right in pairs:
            self._side_by_side[place[left], place[right]] = True
        self._normalise = pieces.normalize
        self._counts = _Counts(self.merge)

    def count(self, text: str) -> int:
        """Number of tokens of a text, as the sentencepiece library gives them."""
        text = self._normalise(text)
        total, start, size = 0, 0, WINDOW_CHARS
        while start < len(text):
            codes = np.minimum(np.frombuffer(text[start : start + size].encode("utf-32-le"), "<u4"), ord(CUT) - 1)
            place = self._place[codes]
            cuts = np.flatnonzero(~self._side_by_side[place[:-1], place[1:]]) + 1
            if start + size < len(text):
                if not len(cuts):
                    size *= 2  # a single part is longer than the window
                    continue
                codes, cuts = codes[: cuts[-1]], cuts[:-1]
            parts = np.insert(codes, cuts, ord(CUT)).tobytes().decode("utf-32-le").split(CUT)
            total += sum(map(self._counts.__getitem__, parts))
            start, size = start + len(codes), WINDOW_CHARS
        return total

    def merge(self, text: str) -> int:
        """Symbols left once no adjacent pair of a text makes a piece."""
        ranks, n = self._ranks, len(text)
        if n < 2:
            return 1 if text in ranks else len(text.encode())
        # ends[i] is where the symbol that starts at i ends, 0 once it was merged away;
        # before[i] is where the symbol to its left starts.
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols = sum(1 if char in ranks else len(char.encode()) for char in text)
        heap = [(ranks[text[i : i + 2]], i, i + 2) for i in range(n - 1) if text[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = ends[left]
            if not right or right >= end or ends[right] != end:
                continue  # one of the two was merged with another symbol in the meantime
            ends[left], ends[right] = end, 0
            symbols -= 1
            first = before[left]
            if first >= 0 and (rank := ranks.get(text[first:end])) is not None:
                heapq.heappush(heap, (rank, first, end))
            if end < n:
                before[end] = left
                if (rank := ranks.get(text[left : ends[end]])) is not None:
                    heapq.heappush(heap, (rank, left, ends[end]))
        return symbols


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Number of tokens of a text; a null text counts as empty, which has none.

    No begin, end or other special token is added, and their strings are ordinary text.
    """

    def counts(texts: pa.Array) -> pa.Array:
        count = worker_cache(PieceCounter, model).count
        return pa.array([count(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)


def count_tokens(docs: DataFrame, model: PieceModel, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``docs``, repeated rows included: doc_id, n_bytes, n_tokens, over_limit.

    Null doc_ids stay null, null texts count as empty, other columns are left out, and an
    empty table gives no rows.  Whole texts are counted, however long.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the token limit."""
    return count_tokens(read_table(spark, tables_dir, "documents"), load_model())
