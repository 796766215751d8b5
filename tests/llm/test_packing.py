"""Packed sequences hold every id once, without gaps or padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from ridewright.llm import cutting_stock, packing


@pytest.mark.parametrize("seed", range(6))
def test_patterns_place_every_item_in_few_bins(seed):
    rng = np.random.default_rng(seed)
    sizes = np.clip(rng.lognormal(1 + seed / 2, 1, (0, 1, 40, 900, 20_000, 300_000)[seed]).astype(int) + 1, 1, 128)
    counts = np.bincount(sizes, minlength=129)[1:]
    chosen = cutting_stock.patterns(counts, 128)
    assert sum((pattern * times for pattern, times in chosen), np.zeros(128, int)).tolist() == counts.tolist()
    assert all(pattern @ np.arange(1, 129) <= 128 for pattern, _ in chosen)
    # The fewest bins are at least the sum of sizes, and at least the items of more than half a bin.
    least = max(-(-int(sizes.sum()) // 128), int((sizes > 64).sum()))
    assert sum(times for _, times in chosen) <= least * 1.01 + 3


def packed(ids, capacity):
    """The packed rows, after checking all that holds for every packing."""
    rows = packing.pack(ids, capacity).collect()
    sequences = defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == capacity or (end < capacity and end & (end - 1) == 0)
    return rows


def test_every_id_is_packed_once(spark):
    rng = np.random.default_rng(4)
    lengths = [0, 1, 1, 64, 63, 65, 640, 5000, *rng.integers(1, 200, 400).tolist(), *[17] * 200]
    documents = {i: rng.integers(0, 1 << 17, n).astype(np.uint32).tobytes() for i, n in enumerate(lengths)}
    table = spark.createDataFrame([(i, bytearray(ids), 1) for i, ids in documents.items()], "doc_id long, ids binary, size int")
    found = defaultdict(bytes)
    for row in sorted(packed(table.repartition(4), 64), key=lambda row: row.start):
        assert row.start * 4 == len(found[row.doc_id]) and row.doc_tokens * 4 == len(documents[row.doc_id])
        found[row.doc_id] += row.ids
    assert found == {i: ids for i, ids in documents.items() if ids}


def test_nulls_and_repeated_rows(spark):
    ids = bytearray(np.arange(5, dtype=np.uint32).tobytes())
    rows = packed(spark.createDataFrame([(None, ids), (None, ids), (1, None)], "doc_id long, ids binary"), 8)
    assert sum(row.length for row in rows) == 10 and {row.doc_id for row in rows} == {None}
    assert packed(spark.createDataFrame([], "doc_id long, ids binary"), 8) == []


def test_ids_are_those_of_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {0: None, 1: "", 2: "Don't stop.\n\n  Now", 3: "one<|endoftext|> two", 4: "naïve 😀 \x00 ́"}
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.tokens(documents(texts.items()), os.path.join(folder, "byte_bpe_50k.tiktoken"), 1, {"<|endoftext|>": 50256})
    found = {row.doc_id: np.frombuffer(row.ids, np.uint32).tolist() for row in rows.collect()}
    assert found == {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}
