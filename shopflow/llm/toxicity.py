"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the text and the
probabilities that the earlier models gave, so related categories help each other.  In
training, those earlier probabilities come from models that did not see the document
(out-of-fold), as they will for new text.

A text's features are its distinct words and their beginnings, so that inflected and
compounded forms of a word share evidence.  Every fit keeps only the features that
differ most between its two classes.  Models are fitted on a bounded sample of labelled
documents, one task for each penalty that is tried; every whole text is scored.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.worker_cache import worker_cache
from shopflow.sources.tables import read_table

TRAIN_ROWS = 12_000
FOLDS = 3
FEATURES = 1_500
STEPS = 120
# Weight penalties to choose from, by accuracy on documents left out of a fit.
PENALTIES = (1e-6, 1e-4)
BITS = 20
# Documents whose features are laid out in one array at a time while fitting.
BLOCK_DOCS = 500
BEGINNINGS = (4, 5, 6)
PUNCTUATION = "".join(map(chr, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])) + "¡¿«»…“”„’"
CACHE_WORDS = 150_000
# Documents whose features a worker holds before it hands them on.
ROWS_AT_ONCE = 500


class Words(dict):
    """Feature numbers of each word as written, made on first sight."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        plain = word.lower().strip(PUNCTUATION)
        parts = {plain, *(plain[:n] + "-" for n in BEGINNINGS if len(plain) >= n)} - {""}
        ids = tuple(zlib.crc32(p.encode()) >> (32 - BITS) for p in parts)
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids


def features(text: str, words: Words) -> list[int]:
    """Distinct feature numbers of a text."""
    return list(set().union(*map(words.__getitem__, set(text.split()))))


@dataclass(frozen=True)
class Linear:
    """Weights by feature number, weights of earlier probabilities, and a constant."""

    weights: dict[int, float]
    earlier: tuple[float, ...]
    constant: float

    def probability(self, found: Sequence[int], earlier: Sequence[float]) -> float:
        get = self.weights.get
        text = sum([get(f, 0.0) for f in found]) / max(1, len(found)) ** 0.5
        return float(_sigmoid(self.constant + text + sum(w * p for w, p in zip(self.earlier, earlier))))


@dataclass(frozen=True)
class Chain:
    """One model per category, in order, and the probability from which the last applies."""

    categories: tuple[str, ...]
    models: tuple[Linear, ...]
    threshold: float

    def probabilities(self, found: Sequence[int]) -> list[float]:
        out: list[float] = []
        for model in self.models:
            out.append(model.probability(found, out))
        return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _blocks(docs: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row number and feature number of every feature of every document, in blocks."""
    for start in range(0, len(docs), BLOCK_DOCS):
        block = docs[start : start + BLOCK_DOCS]
        yield np.repeat(np.arange(start, start + len(block)), [len(d) for d in block]), np.concatenate(block).astype(np.int64)


def fit_linear(docs: Sequence[np.ndarray], earlier: np.ndarray, labels: np.ndarray, penalty: float) -> Linear:
    """Logistic regression by Adam on the features that set the classes apart."""
    sizes = np.array([len(d) for d in docs])
    n_yes = max(1, labels.sum())
    n_no = max(1, len(labels) - labels.sum())
    yes, no = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for rows, ids in _blocks(docs):
        positive = labels[rows] > 0
        yes += np.bincount(ids[positive], minlength=1 << BITS)
        no += np.bincount(ids[~positive], minlength=1 << BITS)
    spread = np.sqrt((yes + no + 1) / len(labels))
    apart = np.abs(yes / n_yes - no / n_no) / spread * (yes + no >= 3)
    chosen = np.sort(np.argsort(-apart, kind="stable")[:FEATURES])
    del yes, no, spread, apart
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    found = [(rows[place[ids] >= 0], place[ids][place[ids] >= 0]) for rows, ids in _blocks(docs)]
    rows, cols = (np.concatenate(parts) for parts in zip(*found))
    values = (1 / np.sqrt(np.maximum(sizes, 1)))[rows]

    n = len(chosen)
    theta, mean, square = (np.zeros(n + earlier.shape[1] + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        scores = np.bincount(rows, weights=theta[cols] * values, minlength=len(docs))
        wrong = _sigmoid(scores + earlier @ theta[n:-1] + theta[-1]) - labels
        slope = np.concatenate(
            [np.bincount(cols, weights=wrong[rows] * values, minlength=n), wrong @ earlier, [wrong.sum()]]
        ) / max(1, len(docs))
        slope[:-1] += penalty * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta -= 0.3 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    used = zip(chosen.tolist(), theta[:n].tolist())
    return Linear({f: w for f, w in used if abs(w) > 1e-3}, tuple(theta[n:-1].tolist()), float(theta[-1]))


def fit_chain(sample: DataFrame, categories: Sequence[str], folds: int = FOLDS) -> Chain:
    """Fit the chain on ``training_rows``.

    Penalty and threshold are those with the best F1 score on out-of-fold probabilities.
    Without any labelled documents every probability is one half and nothing applies.
    """

    def fit(rows: pa.Table) -> pa.Table:
        worker_cache(dict)  # in place of what an earlier stage left in this process
        trial = rows["trial"][0].as_py()
        order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        # Views of the rows as they came; the features are never copied as a whole.
        found = [x.values.to_numpy() for x in rows["found"]]
        docs = [found[i] for i in order]
        labels = np.column_stack([rows[c].to_numpy() for c in categories])[order]
        chain, f1 = _fit_with(docs, labels, categories, folds, PENALTIES[trial])
        return pa.table({"trial": pa.array([trial], pa.int32()), "f1": [f1], "chain": [pickle.dumps(chain)]})

    trials = sample.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(len(PENALTIES) - 1))))
    fitted = trials.groupBy("trial").applyInArrow(fit, "trial int, f1 double, chain binary").collect()
    if not fitted:
        return Chain(tuple(categories), tuple(Linear({}, (0.0,) * i, 0.0) for i in range(len(categories))), 1.0)
    return pickle.loads(max(fitted, key=lambda r: (r.f1, -r.trial)).chain)


def _fit_with(docs: Sequence[np.ndarray], labels: np.ndarray, categories: Sequence[str], folds: int, penalty: float) -> tuple[Chain, float]:
    """A chain fitted with one penalty, and its out-of-fold F1 score for the last category."""
    fold = np.arange(len(docs)) % folds
    earlier, models = np.zeros((len(docs), 0)), []
    for column in labels.T.astype(float):
        held_out = np.zeros(len(docs))
        for k in range(folds):
            seen = np.flatnonzero(fold != k)
            model = fit_linear([docs[i] for i in seen], earlier[seen], column[seen], penalty)
            for i in np.flatnonzero(fold == k):
                held_out[i] = model.probability(docs[i].tolist(), earlier[i])
        models.append(fit_linear(docs, earlier, column, penalty))
        earlier = np.column_stack([earlier, held_out])
    threshold, f1 = best_threshold(held_out, column)
    return Chain(tuple(categories), tuple(models), threshold), f1


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The threshold with the best F1 score, and that score; 1 and 0 without positive labels."""
    order = np.argsort(-probabilities, kind="stable")
    right = np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    best = int(np.argmax(f1))
    below = probabilities[order[best + 1]] if best + 1 < len(order) else 0.0
    return (float((probabilities[order[best]] + below) / 2), float(2 * f1[best])) if right[-1] else (1.0, 0.0)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the features of each text in place of the text, a few rows at a time."""
    words = worker_cache(Words)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            found = [np.sort(np.array(features(t.as_py() or "", words), np.int32)) for t in rows["text"]]
            rest = rows.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.list_(pa.int32()))], names=[*rest.schema.names, "found"])


def training_rows(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAIN_ROWS) -> DataFrame:
    """Labels and features (``found``) of about ``rows`` labelled documents, chosen by hash of doc_id."""
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(rows / total * (1 << 30)))

    sample = docs.select("doc_id", "text").join(known, "doc_id").select(
        "doc_id", *[F.col(c).cast("int").alias(c) for c in categories], "text"
    )
    schema = "doc_id long, " + "".join(f"`{c}` int, " for c in categories) + "found array<int>"
    return sample.mapInArrow(_extracted, schema)


def score(text: Column, chain: Chain) -> Column:
    """Struct of one probability per category; an empty or null text is scored as empty."""
    kind = pa.struct([(c, pa.float64()) for c in chain.categories])

    def run(texts: pa.Array) -> pa.Array:
        words = worker_cache(Words)
        found = [chain.probabilities(features(t.as_py() or "", words)) for t in texts]
        return pa.array([dict(zip(chain.categories, p)) for p in found], kind)

    return F.arrow_udf(run, "struct<" + ",".join(f"`{c}`:double" for c in chain.categories) + ">")(text)


def labelled_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for the two judgements that labels hold: poor quality, then toxic."""
    judged = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), F.col("toxic"))
    return fit_chain(training_rows(docs, judged, ["poor", "toxic"]), ["poor", "toxic"])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's category probabilities and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    chain = labelled_chain(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", score(F.col("text"), chain).alias("p"))
    return scored.select(
        "doc_id", (F.col("p.toxic") >= chain.threshold).alias("toxic"), F.col("p.toxic").alias("toxic_probability"), F.col("p.poor").alias("poor_probability")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic, unchanged."""
    chain = labelled_chain(docs, labels)
    return docs.where(score(F.col("text"), chain)["toxic"] < chain.threshold)
