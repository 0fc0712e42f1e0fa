"""Score texts by context-tree weighting over bytes, beside a word-frequency baseline.

Every byte is coded as eight binary decisions.  Each decision has a tree of contexts, the
bytes before it; a context estimates the decision from its counts (Krichevsky-Trofimov),
and the estimates of all its depths are mixed by how well each depth has coded the training
texts as a whole.  The sum over a text is its log probability, so also its code length.

The tree is never in one place.  Texts are packed into chunks, each sends its distinct
contexts with their training counts to the part of the tree that holds them, and gets back
the mixed log probability of each.  A part holds all contexts that end in the same two bytes,
so its trees are whole from depth two on.  The two depths above span all parts: a first pass
sums, for each last byte, the counts and how well the parts have coded them, and the second
answers with these sums at hand.  Where a longer context was never seen in training, the
estimate of the next shorter one stands.  What chunks send to a part is summed as it arrives
and set aside on disk until the answers are known, so memory follows the number of different
contexts and not that of chunks.

Word counts for the baseline travel the same way.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import word_hashes
from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

DEPTH, SHARED = 5, 2
CHUNK_BYTES = 8 << 20
CHUNKS_PER_FILE = 4
# A part of the tree for so many chunks.
CHUNKS_PER_PART = 4
LEAST_PARTS, MOST_PARTS = 32, 4096
HELD_KEYS = 1 << 20  # keys that a part holds before it sums them, at 16 bytes each
FOLDS, HELD_OUT = 7, 2
WORD, BYTE = 0, 1
# How answers are packed: exact counts of words, log probabilities of contexts.
ANSWER = {WORD: "<f8", BYTE: "<f4"}
# Bytes of one number, by kind, in what chunks send and in what they get back.
COUNT_WIDTH, ANSWER_WIDTH = {WORD: 4, BYTE: 4}, {WORD: 8, BYTE: 4}
# Places for one last byte and the digits known so far, of which the first is always one.
NODES = 1 << 16

PACKED = pa.schema([("chunk", pa.int64()), ("kind", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
TEXTS = pa.schema([("chunk", pa.int64()), ("bytes", pa.int64()), ("learned", pa.int64()), ("docs", pa.binary())])
SUMS = pa.schema([("node", pa.int64()), ("zeros", pa.float64()), ("ones", pa.float64()), ("deeper", pa.float64())])
SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_words", pa.int64()), ("n_known", pa.int64()), ("known_log", pa.float64()), ("score", pa.float64()), ("n_bytes", pa.int64())]
)


def contexts(text: str | None) -> np.ndarray:
    """A key for each byte of a text and its end: the five bytes before it, latest first, then it.

    A-Z count as lower case.  The text starts after zero bytes and ends with one.
    """
    raw = np.frombuffer(b"\0" * DEPTH + (text or "").encode().lower() + b"\0", np.uint8).astype(np.uint64)
    n = len(raw) - DEPTH
    keys = np.zeros(n, np.uint64)
    for back in range(1, DEPTH + 1):
        keys = keys << np.uint64(8) | raw[DEPTH - back : DEPTH - back + n]
    return keys << np.uint64(8) | raw[DEPTH:]


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for z > 0, by Stirling's series at z + 8."""
    high = z + 8
    series = 1 / (12 * high) - 1 / (360 * high**3) + 1 / (1260 * high**5)
    return (high - 0.5) * np.log(high) - high + 0.5 * np.log(2 * np.pi) + series - sum(np.log(z + i) for i in range(8))


def _coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a context's own estimates give to all its decisions."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _odds(single: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(single - deeper, -700, 700))


def _mixed(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The mixture from the longest contexts up to two bytes, for each binary digit.

    Gives whether each key has the digit set, its node of depth one, its context of depth two
    and the chance of its digit there; then for these contexts the decisions seen and the
    weighted log probability.
    """
    byte = keys & np.uint64(255)
    depths = []
    for depth in range(DEPTH, SHARED - 1, -1):
        cut = np.uint64(8 * (DEPTH - depth + 1))
        codes, place = np.unique(keys >> cut << np.uint64(8) | byte, return_inverse=True)
        depths.append((codes, place, np.bincount(place, counts, len(codes))))
    for digit in range(8):
        taken = byte >> np.uint64(7 - digit) & np.uint64(1) == 1
        below = None
        for codes, place, n in depths:
            starts = codes >> np.uint64(8 - digit)
            node = np.concatenate([[0], np.cumsum(starts[1:] != starts[:-1])])
            ones = np.bincount(node, n * (codes >> np.uint64(7 - digit) & np.uint64(1)))
            seen = np.bincount(node, n)
            own = node[place]
            single = _coded(seen - ones, ones)
            estimate = (np.where(taken, ones[own], (seen - ones)[own]) + 0.5) / (seen[own] + 1)
            if below is None:
                weighted, chance = single, estimate
            else:
                deeper_own, deeper_seen, deeper_weighted = below
                parent = np.zeros(len(deeper_seen), np.int64)
                parent[deeper_own] = own
                deeper = np.bincount(parent, deeper_weighted, len(seen))
                weighted = np.logaddexp(single, deeper) - np.log(2)
                odds = _odds(single, deeper)[own]
                chance = np.where(deeper_seen[deeper_own] > 0, (odds * estimate + chance) / (odds + 1), estimate)
            below = own, seen, weighted
        last = keys >> np.uint64(8 * DEPTH) << np.uint64(8)
        yield taken, (last | np.uint64(1 << digit) | byte >> np.uint64(8 - digit)).astype(np.int64), own, chance, seen, weighted


def short_sums(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per node of depth one its zeros, its ones, and the weighted logs of its contexts of depth two.

    Those of several parts of the tree add up.
    """
    sums = np.zeros((3, NODES))
    if len(keys):
        for taken, node, own, _, seen, weighted in _mixed(keys, counts):
            parent = np.zeros(len(seen), np.int64)
            parent[own] = node
            sums += [np.bincount(node, counts * ~taken, NODES), np.bincount(node, counts * taken, NODES), np.bincount(parent, weighted, NODES)]
    return sums


def short_contexts(sums: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For depths one and zero: decisions seen, estimate of a one, and odds against longer contexts."""
    found = []
    for _ in range(SHARED):
        zeros, ones, deeper = sums
        single = _coded(zeros, ones)
        found.append((zeros + ones, (ones + 0.5) / (zeros + ones + 1), _odds(single, deeper)))
        weighted = np.logaddexp(single, deeper) - np.log(2)
        sums = np.stack([zeros, ones, weighted]).reshape(3, -1, 256).sum(axis=1)
    return found


def mixed_logs(keys: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, ...]] | None = None) -> np.ndarray:
    """log10 probability of each key's last byte after its context.

    Keys are sorted and distinct, and hold every key with a count that shares two context
    bytes with any of them.  ``short`` has the shorter contexts of the whole tree; without it,
    the given keys are the whole tree.
    """
    if short is None:
        short = short_contexts(short_sums(keys, counts))
    total = np.zeros(len(keys))
    for taken, node, own, chance, seen, _ in _mixed(keys, counts) if len(keys) else ():
        known = seen[own]
        for all_seen, one, odds in short:
            place = node % len(one)
            estimate = np.where(taken, one[place], 1 - one[place])
            chance = np.where(known > 0, (odds[place] * estimate + chance) / (odds[place] + 1), estimate)
            known = all_seen[place]
        total += np.log10(chance)
    return total


def _tight(raw: bytes, width: int) -> bytes:
    """Numbers of ``width`` bytes compressed: first all their first bytes, then all their second ones."""
    planes = np.frombuffer(raw, np.uint8).reshape(-1, width).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _loose(packed: bytes, width: int) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8).reshape(width, -1).T.tobytes()


def _recoded(batch: pa.RecordBatch | pa.Table, code: Callable[[bytes, int], bytes], width: dict[int, int]) -> pa.RecordBatch | pa.Table:
    """The rows with their keys and counts compressed or restored; counts take ``width`` bytes by kind."""
    kinds = batch["kind"].to_pylist()
    keys = [code(k.as_py(), 8) for k in batch["keys"]]
    counts = [code(c.as_py(), width[kind]) for kind, c in zip(kinds, batch["counts"])]
    columns = [batch["chunk"], batch["kind"], batch["part"], pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
    return type(batch).from_arrays(columns, schema=PACKED)


def _by_part(chunk: int, kind: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[dict]:
    group = keys >> np.uint64(8 * (DEPTH - SHARED + 1)) if kind == BYTE else keys
    part = ((group * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        rows = order[cuts[p] : cuts[p + 1]]
        yield {"chunk": chunk, "kind": kind, "part": p, "keys": keys[rows].tobytes(), "counts": counts[rows].astype("<i4").tobytes()}


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _counted(keys: list[np.ndarray], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all documents, with how often those to learn from have them."""
    none = [np.zeros(0, np.uint64)]
    learned, n = np.unique(np.concatenate(none + [k for k, use in zip(keys, learn) if use]), return_counts=True)
    others = np.unique(np.concatenate(none + [k for k, use in zip(keys, learn) if not use]))
    distinct = np.union1d(learned, others)
    counts = np.zeros(len(distinct), np.int64)
    counts[np.searchsorted(distinct, learned)] = n
    return distinct, counts


class _Lookup:
    """Values of keys that are all known, by a table of hash slots.

    Slots that several keys share hold no number; those keys are searched for instead.
    """

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys, self._values = keys[order], values[order]
        slots = self._slots(keys)
        self._table = np.full(1 << self.BITS, np.nan, values.dtype)
        self._table[slots] = values
        self._table[np.bincount(slots, minlength=1 << self.BITS) > 1] = np.nan

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = self._table[self._slots(keys)]
        shared = np.flatnonzero(np.isnan(found))
        if len(shared):
            found[shared] = self._values[np.searchsorted(self._keys, keys[shared])]
        return found


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Documents packed into one row for about every ``chunk_bytes`` of text."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def packed() -> pa.RecordBatch:
        docs = pa.Table.from_batches(held)
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(docs)
        learned = docs.num_rows - (pc.sum(docs["held_out"]).as_py() or 0)
        return pa.RecordBatch.from_pylist([{"chunk": number, "bytes": size, "learned": learned, "docs": out.getvalue().to_pybytes()}], schema=TEXTS)

    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < batch.num_rows:
            end = min(int(np.searchsorted(ends, done + chunk_bytes - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            size += int(ends[end - 1]) - done
            start, done = end, int(ends[end - 1])
            if size >= chunk_bytes:
                yield packed()
                number, held, size = number + 1, [], 0
    if held:
        yield packed()


def _documents(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_py()).read_all()


def _summarised(number: int, docs: pa.Table, parts: int) -> pa.RecordBatch:
    """Distinct words and contexts of a chunk, with their counts in training documents."""
    learn = ~docs["held_out"].to_numpy()
    rows: list[dict] = []
    for kind, keys_of in ((WORD, word_hashes), (BYTE, contexts)):
        rows += _by_part(number, kind, *_counted([keys_of(text.as_py()) for text in docs["text"]], learn), parts)
    return pa.RecordBatch.from_pylist(rows, schema=PACKED)


def _answers(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], schema=PACKED)


class _Sum:
    """Counts by key, added up as they arrive."""

    def __init__(self) -> None:
        self._known, self._n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._keys: list[np.ndarray] = []
        self._counts: list[np.ndarray] = []
        self._held = 0

    def add(self, keys: bytes, counts: bytes) -> None:
        self._keys.append(np.frombuffer(keys, np.uint64))
        self._counts.append(np.frombuffer(counts, "<i4"))
        self._held += len(self._keys[-1])
        if self._held >= max(HELD_KEYS, len(self._known)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self._known, self._n = _summed(np.concatenate([self._known, *self._keys]), np.concatenate([self._n, *self._counts]))
        self._keys, self._counts, self._held = [], [], 0
        return self._known, self._n


def _part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a part adds to the shorter contexts.

    For words it is one row, for node -1: how many different ones were counted, and how many.
    """
    found, kind = _Sum(), WORD
    for batch in batches:
        kind = batch["kind"][0].as_py()
        for keys, counts in zip(batch["keys"], batch["counts"]):
            found.add(keys.as_py(), counts.as_py())
    keys, n = found.total()
    if kind == WORD:
        columns = [[-1], [(n > 0).sum()], [n.sum()], [0.0]]
    else:
        sums = short_sums(keys[n > 0], n[n > 0])
        nodes = np.flatnonzero(sums[0] + sums[1])
        columns = [nodes, *sums[:, nodes]]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SUMS)], schema=SUMS)


def _answered(batches: Iterator[pa.RecordBatch], short: list[tuple[np.ndarray, ...]] | None = None) -> Iterator[pa.RecordBatch]:
    """For each chunk the training count of its words, or the log probability of its contexts."""
    found, asked = _Sum(), []
    kind = part = 0
    with tempfile.SpooledTemporaryFile(max_size=16 * HELD_KEYS) as aside:
        for batch in batches:
            kind, part = batch["kind"][0].as_py(), batch["part"][0].as_py()
            for chunk, keys, counts in zip(batch["chunk"].to_pylist(), batch["keys"], batch["counts"]):
                packed = keys.as_py()
                aside.write(packed)
                asked.append((chunk, len(packed)))
                found.add(packed, counts.as_py())
        known, n = found.total()
        values = (n.astype(float) if kind == WORD else mixed_logs(known, n, short)).astype(ANSWER[kind])
        aside.seek(0)
        rows, size = [], 0
        for chunk, length in asked:
            packed = aside.read(length)
            rows.append((chunk, kind, part, packed, values[np.searchsorted(known, np.frombuffer(packed, np.uint64))].tobytes()))
            size += length
            if size >= 16 * HELD_KEYS:
                yield _answers(rows)
                rows, size = [], 0
        if rows:
            yield _answers(rows)


def _scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over each document of a chunk."""
    tables = []
    for kind in (WORD, BYTE):
        chosen = answers.filter(pa.array(answers["kind"].to_numpy() == kind))
        keys = np.frombuffer(b"".join(chosen["keys"].to_pylist()), np.uint64)
        tables.append(_Lookup(keys, np.frombuffer(b"".join(chosen["counts"].to_pylist()), ANSWER[kind])))
    count_of, log_of = tables
    rows = []
    for text in docs["text"]:
        own, spelled = word_hashes(text.as_py()), contexts(text.as_py())
        found = count_of(own)
        score = log_of(spelled).sum(dtype=float)
        rows.append((len(own), int((found > 0).sum()), float(np.log10(found + 1).sum()), float(score), len(spelled) - 1))
    columns = [docs["doc_id"].to_pylist(), docs["held_out"].to_pylist(), *zip(*rows)]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCORES)], schema=SCORES)


def score_documents(docs: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every whole text; a seventh of the documents, by checksum of doc_id, is held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that training
    documents have), train_tokens, base_score (add-one word frequencies), score (the model's
    log10 probability of the text) and bits_per_byte (its code length).  A null text counts as
    empty; rows without doc_id are learned from.
    """
    spark = docs.sparkSession
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % FOLDS
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (fold == HELD_OUT).alias("held_out"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _chunks(batches, chunk_bytes)

    kept = "chunk long, bytes long, learned long, docs binary"
    wanted.mapInArrow(pack, kept).write.option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(f"{folder}/texts")
    texts = spark.read.schema(kept).parquet(f"{folder}/texts")
    size, learned = texts.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    parts = min(MOST_PARTS, max(LEAST_PARTS, size // (CHUNKS_PER_PART * chunk_bytes)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["chunk"].to_pylist(), batch["docs"]):
                yield _recoded(_summarised(number, _documents(docs), parts), _tight, COUNT_WIDTH)

    packed = "chunk long, kind long, part long, keys binary, counts binary"
    texts.select("chunk", "docs").mapInArrow(summarise, packed).write.parquet(f"{folder}/asked")
    asked = spark.read.schema(packed).parquet(f"{folder}/asked").groupBy("kind", "part")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _part_sums(_recoded(batch, _loose, COUNT_WIDTH) for batch in batches)

    # Decimal sums do not depend on the order of the parts.
    exact = [F.sum(F.col(c).cast("decimal(28,9)")).cast("double").alias(c) for c in ("zeros", "ones", "deeper")]
    sums, (distinct, total) = np.zeros((3, NODES)), (0, 0)
    for node, *values in asked.applyInArrow(add_up, "node long, zeros double, ones double, deeper double").groupBy("node").agg(*exact).collect():
        if node < 0:
            distinct, total = values[:2]
        else:
            sums[:, node] = values
    short = short_contexts(sums)
    train_tokens, kinds = int(total) + learned, int(distinct) + (learned > 0)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _answered((_recoded(batch, _loose, COUNT_WIDTH) for batch in batches), short):
            yield _recoded(batch, _tight, ANSWER_WIDTH)

    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _scored(_documents(chunk["docs"][0]), _recoded(answers, _loose, ANSWER_WIDTH))

    scored = texts.select("chunk", "docs").groupBy("chunk").cogroup(asked.applyInArrow(answer, packed).groupBy("chunk")).applyInArrow(
        finish, "doc_id long, held_out boolean, n_words long, n_known long, known_log double, score double, n_bytes long"
    )
    n_tokens = F.col("n_words") + 1
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(learned > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + float(np.log10(learned + 1)) - n_tokens * float(np.log10(train_tokens + kinds + 1))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "lm-scoring"))
