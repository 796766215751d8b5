"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ridewright.llm import substring_dedup
from ridewright.llm.bloom import bloom_filter, may_contain
from ridewright.llm.fm_index import FMIndex
from ridewright.llm.substring_dedup import remove_repeated_passages


def expected(rows, window):
    words = [(text or "").split() for _, text in rows]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for (doc_id, _), w in zip(rows, words):
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for k in range(window)}
        result.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(result, key=str)


def test_matches_a_count_of_all_windows(documents):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, "few words"), (4, "a " * 50), (5, " ".join(passage)), (6, " ".join(passage[:35])), (7, " ".join(passage[:34]))]
    rows += [(8, "same row " * 30), (8, "same row " * 30), (None, " ".join(passage[20:]))]
    for i in range(10, 40):
        own = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(1, 200))]
        a = rng.randrange(40)
        rows.append((i, "\n".join([*own, *passage[a : a + rng.randrange(60)], *own[:40]])))
    for window, anchor in ((35, 12), (8, 3)):
        found = remove_repeated_passages(documents(rows), window, anchor).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, window)


def test_no_shard_gathers_all_surroundings_of_a_common_passage(documents, monkeypatch):
    search = substring_dedup._search

    def checked(group, window):
        assert max(Counter(group["anchor"].to_pylist()).values()) <= 100
        return search(group, window)

    monkeypatch.setattr(substring_dedup, "_search", checked)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join([*(f"a{i}-{k}" for k in range(40)), passage, *(f"b{i}-{k}" for k in range(40))])) for i in range(300)]
    # One shares the words around the passage as well, and one has it twice.
    rows += [(300, rows[0][1][20:]), (301, passage + " between " + passage)]
    found = remove_repeated_passages(documents(rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 35)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_backward_search_finds_what_occurs_twice():
    text = np.r_[np.random.default_rng(1).integers(1, 4, 500), 0]
    starts = np.arange(len(text) - 6)
    passages = [tuple(text[i : i + 6]) for i in starts]
    count = Counter(passages)
    assert FMIndex(text, 6).repeated(text, starts, 6).tolist() == [count[p] > 1 for p in passages]


def test_filters_find_every_key_and_few_others(spark):
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 100_000)
    bits = bloom_filter(spark.createDataFrame([(int(k),) for k in keys[:50_000]], "key long")).value
    found = may_contain(bits, keys)
    assert found[:50_000].all() and found[50_000:].mean() < 0.01


def test_only_texts_with_repeated_passages_are_shuffled(spark, documents, monkeypatch):
    joined, remove = spark.sparkContext.accumulator(0), substring_dedup._remove

    def counted(batches, window):
        for batch in batches:
            joined.add(len(batch) if "spans" in batch.schema.names else 0)
            yield from remove(iter([batch]), window)

    monkeypatch.setattr(substring_dedup, "_remove", counted)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [*enumerate(" ".join(f"w{i}-{k}" for k in range(60)) for i in range(50)), (50, passage), (51, passage)]
    assert sorted(map(tuple, remove_repeated_passages(documents(rows)).collect()), key=str) == expected(rows, 35)
    assert 2 <= joined.value < 10


def test_joins_meet_equal_segments_once(documents, monkeypatch):
    """However many documents hold a common passage, each different segment is one row where windows are counted."""
    met, only = [], substring_dedup.only

    def counted(df, ids, on, how="left_semi"):
        met.append(df.count())
        return only(df, ids, on, how)

    monkeypatch.setattr(substring_dedup, "only", counted)
    passage = " ".join(f"p{i}" for i in range(60))
    text = " ".join(f"c{i}" for i in range(100))
    rows = [(i, f"a{i} {passage}") for i in range(120)] + [(i, text) for i in range(200, 800)]
    found = remove_repeated_passages(documents(rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 35)
    assert met and max(met) < 600
