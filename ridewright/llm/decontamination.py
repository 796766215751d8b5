"""Benchmark decontamination by greedy string tiling.

A document that shares a short word sequence (a seed) with a benchmark item is compared with it: the
longest sequence that both have and no earlier tile covers becomes a tile, again and again, until
none of the least length is left. Tiles may stand in any order, so a passage whose sentences were
moved about is found too. The share of the item's words under tiles decides.

Benchmark items are a query set run against all documents, in blocks of bounded size. Letter case
and punctuation don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.memory import given_back
from ridewright.llm.words import PUNCTUATION, text_chunks, window_hashes, word_hashes, word_spans

LEAST_WORDS = 5
COVERAGE = 0.5
# Words of benchmark items that one pass over the documents compares: 8 bytes each, and as many seeds.
BLOCK_WORDS = 4_000_000


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes, and each row's first word, per run of rows."""
    for row, bounds, content in text_chunks(texts):
        starts, ends, first = word_spans(bounds, content, PUNCTUATION)
        yield row, word_hashes(content, starts, ends, lower=True), first


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (place in item, place in text, words) of each tile.

    Running hashes of ``least`` words give the places where the sequences meet; neighbours on one
    diagonal make a longer match. Of equally long ones the first in the item, then in the text, wins.
    """
    seeds, found = window_hashes(item, least), window_hashes(text, least)
    order = np.argsort(seeds, kind="stable")
    low, high = np.searchsorted(seeds[order], found, "left"), np.searchsorted(seeds[order], found, "right")
    times = high - low
    b = np.repeat(np.arange(len(found)), times)
    a = order[np.repeat(low, times) + np.arange(len(b)) - np.repeat(np.cumsum(times) - times, times)]
    result = []
    while len(a):
        order = np.lexsort((a, b - a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(a) != 1) | (np.diff(b) != 1)])
        lengths = np.diff(np.r_[starts, len(a)]) + least - 1
        best = np.lexsort((b[starts], a[starts], -lengths))[0]
        x, y, n = int(a[starts[best]]), int(b[starts[best]]), int(lengths[best])
        result.append((x, y, n))
        free = ((a + least <= x) | (a >= x + n)) & ((b + least <= y) | (b >= y + n))
        a, b = a[free], b[free]
    return result


def _blocks(benchmark: DataFrame, least: int, limit: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for item in benchmark.toLocalIterator():
        words = np.concatenate([w for _, w, _ in _words(pa.array([item.text], pa.string()))])
        if len(words) < least:
            continue
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((item.item_id, words))
        size += len(words)
    if block:
        yield block


@given_back
def _compare(
    batches: Iterator[pa.RecordBatch], block: list[tuple[int, np.ndarray]], least: int, coverage: float
) -> Iterator[pa.RecordBatch]:
    seeds = np.concatenate([window_hashes(words, least) for _, words in block])
    owners = np.repeat(np.arange(len(block)), [len(words) - least + 1 for _, words in block])
    order = np.argsort(seeds, kind="stable")
    seeds, owners = seeds[order], owners[order]
    for batch in batches:
        ids, rows = batch.column("doc_id").to_pylist(), []
        for row, words, first in _words(batch.column("text")):
            windows = window_hashes(words, least)
            place = np.minimum(np.searchsorted(seeds, windows), len(seeds) - 1)
            hits = np.flatnonzero(seeds[place] == windows)
            documents = np.searchsorted(first, hits, "right") - 1
            for k in np.unique(documents).tolist():
                text = words[first[k] : first[k + 1]]
                met = np.unique(windows[hits[documents == k]])
                low, high = np.searchsorted(seeds, met, "left"), np.searchsorted(seeds, met, "right")
                for i in sorted({int(o) for a, b in zip(low, high) for o in owners[a:b]}):
                    item_id, item = block[i]
                    covered = sum(n for _, _, n in tiles(item, text, least))
                    if covered >= coverage * len(item):
                        rows.append((ids[row + k], item_id, len(item), covered, covered / len(item)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.float64()]
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "item_words", "covered_words", "coverage"]
        )


@given_back
def _clean(
    batches: Iterator[pa.RecordBatch], block: list[tuple[int, np.ndarray]], least: int, coverage: float
) -> Iterator[pa.RecordBatch]:
    current = []

    def numbered() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            current[:] = [batch]
            yield pa.record_batch([pa.array(np.arange(len(batch))), batch.column("text").cast(pa.string())], ["doc_id", "text"])

    for found in _compare(numbered(), block, least, coverage):
        clean = np.ones(len(current[0]), bool)
        clean[found.column("doc_id").to_numpy()] = False
        yield current[0].filter(pa.array(clean))


def clean(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``contaminated`` finds no item in.

    Each row is judged by its own text, so its doc_id may be null or repeated.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))

    def without(rows: DataFrame, block: list[tuple[int, np.ndarray]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)
        return rows.mapInArrow(lambda batches: _clean(batches, shared.value, least, coverage), docs.schema)

    return reduce(without, _blocks(items.where("text is not null"), least, block_words), docs)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, coverage) where a document holds enough of an item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Null or empty texts, and items of
    fewer than ``least`` words, match nothing. Repeated rows on either side give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    spark, schema = docs.sparkSession, "doc_id long, item_id long, item_words long, covered_words long, coverage double"

    def compared(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)
        return docs.mapInArrow(lambda batches: _compare(batches, shared.value, least, coverage), schema)

    passes = [compared(block) for block in _blocks(items.where("text is not null"), least, block_words)]
    return reduce(DataFrame.union, passes) if passes else spark.createDataFrame([], schema)
