"""Toxicity of whole documents by multiple-instance learning: sentences are scored, documents are labelled.

A sentence's probability of being toxic is a logistic function of its words. A document is toxic when
any sentence is (noisy-or), or for a reason its words don't show (a constant leak, which takes up
wrong labels). The likelihood of the documents' labels trains the word weights, so the model learns
which sentences are to blame without ever seeing a labelled sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.memory import given_back
from ridewright.llm.words import PUNCTUATION, mix, text_chunks, window_hashes, word_hashes, word_spans

THRESHOLD = 0.7
# Labelled documents that train the model, drawn evenly by a hash of their id.
TRAINING_DOCUMENTS = 8_000
SLOTS = 1 << 20
# A word must occur in this many training documents to get a weight.
LEAST_DOCUMENTS = 8
# Smallest shingle hashes, under so many orders, that tell near copies among the training documents.
COPY_SKETCH = 6
# Log-odds of a sentence without telling words: thousands of them still make no toxic document.
BASE = -10.0
STEPS = 200
STEP_SIZE = 0.1
DECAY = 1e-3

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class Model:
    """Weight of each word slot."""

    weights: np.ndarray
    leak: float


def sentences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of rows: first row, number of rows, word slots, each sentence's first word, row and start byte."""
    for row, bounds, content in text_chunks(texts):
        starts, ends, first = word_spans(bounds, content, PUNCTUATION)
        slots = (word_hashes(content, starts, ends, lower=True) % np.uint64(SLOTS)).astype(np.int64)
        begin = np.union1d(np.searchsorted(starts, np.flatnonzero(_SENTENCE_END[content])), first[:-1])
        begin = begin[begin < len(starts)].astype(np.int64)
        rows = np.searchsorted(first, begin, "right") - 1
        yield row, len(bounds) - 1, slots, begin, rows, starts[begin] - bounds[rows]


def _evidence(weights: np.ndarray, slots: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[slots], begin) + BASE if len(begin) else np.zeros(0)


@given_back
def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word slots and sentence starts of each training document."""
    for batch in batches:
        slots, begins = [], []
        for i in range(len(batch)):
            found = [(s, b) for _, _, s, b, _, _ in sentences(batch.column("text").slice(i, 1))]
            slots.append(found[0][0].astype(np.int32).tobytes())
            begins.append(found[0][1].astype(np.int32).tobytes())
        yield pa.record_batch(
            [batch.column("toxic"), pa.array(slots, pa.binary()), pa.array(begins, pa.binary())], ["toxic", "slots", "begins"]
        )


def _without_copies(documents: list[tuple[int, np.ndarray, np.ndarray]]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """One document of each group of near copies: twenty copies of a wrong label are one wrong label."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for document in documents:
        windows = window_hashes(document[1].astype(np.uint64), min(5, len(document[1])))
        sketch = {(k, int(mix(windows ^ np.uint64(k)).min())) for k in range(COPY_SKETCH)}
        if not sketch & seen:
            kept.append(document)
        seen |= sketch
    return kept


def fit(documents: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Fit to (label, word slots, sentence starts) of each document by gradient ascent (Adam)."""
    documents = _without_copies([d for d in documents if len(d[1])])
    labels = np.array([d[0] for d in documents], float)
    weights = np.zeros(SLOTS)
    if not 0 < labels.sum() < len(labels):
        return Model(weights.astype(np.float32), 1.0 if len(labels) and labels.all() else 0.0)
    rate = labels.mean()
    spread = np.concatenate([np.unique(d[1]) for d in documents])
    of = np.repeat(labels, [len(np.unique(d[1])) for d in documents])
    seen, toxic = np.bincount(spread, minlength=SLOTS), np.bincount(spread, of, SLOTS)
    # Words that toxic documents don't have more often than others can't give one away.
    excess = (toxic - seen * rate) / np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
    telling = (seen >= LEAST_DOCUMENTS) & (excess > 3)
    names = np.cumsum(telling) - 1
    words = np.concatenate([d[1] for d in documents])
    offsets = np.r_[0, np.cumsum([len(d[1]) for d in documents])]
    begin = np.concatenate([d[2] + o for d, o in zip(documents, offsets)])
    rows = np.repeat(np.arange(len(documents)), [len(d[2]) for d in documents])
    at = np.flatnonzero(telling[words])
    sentence, word = np.searchsorted(begin, at, "right") - 1, names[words[at]]

    value = np.full(int(telling.sum()) + 1, 1.0)
    value[-1] = -np.log1p(-rate)  # what the leak adds to a document's -log(1 - p)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, value[word], len(begin)) + BASE
        total = np.bincount(rows, np.logaddexp(0, odds), len(documents)) + value[-1]
        slope = labels / -np.expm1(-total) - 1
        chance = 1 / (1 + np.exp(-odds))
        gradient = np.r_[np.bincount(word, (slope[rows] * chance)[sentence], len(value) - 1), slope.sum()] / len(labels)
        gradient[:-1] -= DECAY * value[:-1] / len(labels)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
        change[-1] *= 0.05
        value = value + change
        value[-1] = max(value[-1], 1e-4)
    weights[telling] = value[:-1]
    return Model(weights.astype(np.float32), float(-np.expm1(-value[-1])))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on up to ``limit`` rows of ``labels`` (doc_id, toxic), drawn by hash, and their texts in ``docs``.

    Rows without an id, label or text are passed over. With no labels, or of one kind only, the model
    gives every document the same answer.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (
        texts.where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_features, "toxic int, slots binary, begins binary")
        .collect()
    )
    # In one order, whatever order the tasks end in, so that training repeats exactly.
    rows.sort(key=lambda r: (r.toxic, bytes(r.slots)))
    return fit([(r.toxic, np.frombuffer(r.slots, np.int32), np.frombuffer(r.begins, np.int32)) for r in rows])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, worst = np.full(len(batch), model.leak), np.full(len(batch), -1, np.int64)
        for row, count, slots, begin, rows, at in sentences(batch.column("text")):
            odds = _evidence(model.weights, slots, begin)
            total = np.bincount(rows, np.logaddexp(0, odds), count)
            scores[row : row + count] = 1 - (1 - model.leak) * np.exp(-total)
            order = np.lexsort((-at, odds))  # the last of a row is its worst sentence, the first of equals
            top = np.full(count, -1, np.int64)
            top[rows[order]] = at[order]
            worst[row : row + count] = top
        yield pa.record_batch(
            [*batch.columns, pa.array(scores), pa.array(worst, mask=worst < 0)], [*batch.schema.names, "score", "worst_sentence"]
        )


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, worst_sentence, predicted) for every row of ``docs`` (doc_id, text, ...).

    ``worst_sentence`` is the byte at which the sentence most to blame starts. A text without words,
    or null, has no such sentence, and the leak as its score. Repeated rows are scored one by one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The weights travel once per executor, not in every task.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @given_back
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _score(batches, shared.value):
            yield batch.select(["doc_id", "score", "worst_sentence"])

    found = rows.mapInArrow(scored, "doc_id long, score double, worst_sentence long")
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def accepted(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @given_back
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.record_batch([batch.column("text").cast(pa.string())], ["text"])
            scores = next(_score(iter([texts]), shared.value)).column("score").to_numpy()
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(filtered, docs.schema)
