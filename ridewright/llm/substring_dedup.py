"""Removal of passages that occur elsewhere too, by FM-indexes over shards of the corpus.

Passages are windows of a set number of words. To meet in one shard, equal windows go where their
anchor sends them: the short word sequence inside them with the smallest hash. Neighbouring windows
mostly share an anchor and travel as one segment.

1. Anchors are counted. Text whose anchors occur once can't repeat and goes no further: a Bloom filter of
   the repeated ones tells, wherever texts are read.
2. Segments at repeated anchors are gathered, equal ones as one row with their count.
3. Each shard indexes its segments and streams them against the index: a backward search tells which
   windows occur twice.
4. At the edges of a passage, segments hold words around it too, so they differ from document to
   document. Anchors that gather many different segments are left out of the shards: their segments
   are cut into single windows, which are counted by all their words.
5. The words that those windows cover are removed from the documents. Only texts that may have any are
   shuffled, by another Bloom filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewright.llm import scatter
from ridewright.llm.bloom import bloom_filter, may_contain
from ridewright.llm.fm_index import FMIndex
from ridewright.llm.storage import join_groups, kept, only
from ridewright.llm.words import text_chunks, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
# Different segments at one anchor that a shard still indexes together.
SHARD_SEGMENTS = 100


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling the width that is covered."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and end of each run of windows that share an anchor."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, width = window_hashes(words, anchor), window - anchor + 1
    lowest = _sliding_minimum(hashes, width)
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    # A place is an anchor when it is the lowest of some window over it. More places than runs mean
    # that an anchor occurs twice in a run, which then has to be split by place.
    edge = np.zeros(width - 1, np.uint64)
    if (~_sliding_minimum(~np.r_[edge, lowest, edge], width) == hashes).sum() > len(first):
        at = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(axis=1) + np.arange(len(lowest))
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return lowest[first], first, np.r_[first[1:], len(lowest)]


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of every text."""
    for row, bounds, content in text_chunks(batch.column("text")):
        starts, ends, first = word_spans(bounds, content)
        words = word_hashes(content, starts, ends, lower=False)
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            yield row + k, words[a:b]


def _list_anchors(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_anchors(words, window, anchor)[0] for _, words in _documents(batch)]
        yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["anchor"])


def _segments(batches: Iterator[pa.RecordBatch], window: int, anchor: int, repeated: Broadcast) -> Iterator[pa.RecordBatch]:
    """The segments at anchors that may be in the filter ``repeated``, with 4 bytes of each word's hash."""
    for batch in batches:
        keys, rows = batch.column("document").to_pylist(), []
        for row, words in _documents(batch):
            names, first, end = _anchors(words, window, anchor)
            wanted = may_contain(repeated.value, names)
            if not wanted.any():
                continue
            short = words.astype(np.uint32)
            for name, a, b in zip(names[wanted].view(np.int64).tolist(), first[wanted].tolist(), end[wanted].tolist()):
                rows.append((keys[row], a, name, short[a : b + window - 1].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["document", "start", "anchor", "words"])


def _search(group: pa.Table, window: int) -> pa.Table:
    """Runs of repeated windows, (from, to) within their segment, in one shard's different segments."""
    segments = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["words"]]
    sizes = np.array([len(x) for x in segments])
    # Symbol 0 ends a segment, so no match runs over an end.
    joined = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    text = np.insert(joined, np.cumsum(sizes), 0)
    begin = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - window + 1
    owner = np.repeat(np.arange(len(segments)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    repeated = (group["copies"].to_numpy() > 1)[owner]
    unsure = np.flatnonzero(~repeated)
    if len(unsure):
        repeated[unsure] = FMIndex(text, window).repeated(text, begin[owner[unsure]] + offset[unsure], window)
    owner, offset = owner[repeated], offset[repeated]
    new = np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)][: len(owner)]
    last = np.r_[new[1:], True][: len(owner)]
    return pa.table(
        {
            "segment": group["segment"].combine_chunks().take(pa.array(owner[new])),
            "low": pa.array(offset[new].astype(np.int64)),
            "high": pa.array(offset[last].astype(np.int64)),
        }
    )


def _count_windows(segments: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows like those of ``_search``, found by grouping single windows by their words."""
    windows = kept(
        segments.select("segment", "copies", "words", F.explode(F.expr(f"sequence(0L, length(words) div 4 - {window})")).alias("low"))
        .withColumn("content", F.expr(f"unhex(sha2(substring(words, cast(4 * low + 1 AS int), {4 * window}), 256))"))
        .drop("words")
    )
    groups = windows.groupBy("content").agg(F.count("*").alias("group_size"), F.sum("copies").alias("total")).where("total > 1")
    place = F.row_number().over(Window.partitionBy("segment").orderBy("low"))
    return (
        join_groups(windows, groups, ["content"])
        .select("segment", "low", (F.col("low") - place).alias("run"))
        .groupBy("segment", "run")
        .agg(F.min("low").alias("low"), F.max("low").alias("high"))
        .drop("run")
    )


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        found = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [None] * len(batch)
        for text, spans in zip(batch.column("text").to_pylist(), found):
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            totals.append(len(words))
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [s["low"] for s in spans], 1)
                np.add.at(change, [s["high"] + window for s in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def _those(batches: Iterator[pa.RecordBatch], names: Broadcast, found: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose ``document`` may be in the filter ``names``; or, unless ``found``, the other rows."""
    for batch in batches:
        yield batch.filter(pa.array(may_contain(names.value, batch.column("document").to_numpy()) == found))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text, ...).

    Each word inside ``window`` consecutive words that also start anywhere else, in the same document
    or another, is removed; all windows are judged on the texts as they came. ``text`` has the words
    that are left, joined by one space. Null texts are empty. Repeated rows are copies of each other,
    so both lose what they share.
    """
    if not 0 < anchor <= window:
        raise ValueError("an anchor has at least one word and fits into a window")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows with one doc_id and text share a name and, being equal, all that is found for it.
    docs = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    anchors = docs.select("text").mapInArrow(
        lambda batches: _list_anchors(batches, window, anchor), "anchor long"
    )
    repeated = bloom_filter(kept(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")))
    # Stored, as texts are cut into segments once and looked up twice.
    segments = kept(
        docs.select("document", "text")
        .mapInArrow(lambda batches: _segments(batches, window, anchor, repeated), "document long, start long, anchor long, words binary")
        .withColumn("segment", F.xxhash64("anchor", "words"))
    )
    # Stored, so that joins meet each different segment once, however many documents have it.
    different = kept(segments.groupBy("segment", "anchor", "words").agg(F.count("*").alias("copies")))
    crowded = kept(different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_SEGMENTS).select("anchor"))

    shards = scatter.bucket_count(spark)
    runs = (
        only(different, crowded, "anchor", "left_anti")
        .groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
        .applyInArrow(lambda group: _search(group, window), "segment long, low long, high long")
        .unionByName(_count_windows(only(different, crowded, "anchor"), window))
    )
    spans = kept(
        segments.select("document", "start", "segment")
        .join(runs, "segment")
        .groupBy("document")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans"))
    )
    names, result = bloom_filter(spans.select("document")), "doc_id long, n_words long, n_removed long, text string"
    whole = docs.mapInArrow(lambda batches: _remove(_those(batches, names, False), window), result)
    others = docs.mapInArrow(lambda batches: _those(batches, names, True), docs.schema).join(spans, "document", "left")
    return whole.unionByName(others.select("doc_id", "text", "spans").mapInArrow(lambda batches: _remove(batches, window), result))
