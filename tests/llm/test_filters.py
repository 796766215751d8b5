"""Decontamination, toxicity, sharding and preference pairs on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ridewright.llm import decontamination, preferences, sharding, toxicity

RNG = random.Random(11)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_leaks_are_found_in_any_order(spark, documents):
    item = prose(40).split()
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, prose(30)), (9, None), (10, "too short")], "item_id long, text string")
    moved = " ".join([prose(50), *item[20:], prose(5), *item[:20], prose(9)]).upper().replace(" W", ", W")
    rows = [(1, moved), (2, " ".join(item[:15]) + " " + prose(60)), (3, None), (4, ""), (5, prose(500)), (6, " ".join(item) * 2)]
    for block in (4_000_000, 1):
        found = decontamination.contaminated(documents(rows), benchmark, block_words=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (6, 7)]
    assert decontamination.contaminated(documents(rows), benchmark.limit(0)).count() == 0


def test_leaks_are_dropped_by_row(spark, documents, scratch_dir):
    items = [prose(30), prose(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    benchmark.write.parquet(f"{scratch_dir}/leaks/benchmark.parquet")
    docs = documents([(None, items[0]), (None, "no id"), (1, items[1]), (1, "same id"), (2, None)])
    for left in (corpus_pipeline.drop_benchmark_leaks(spark, docs, f"{scratch_dir}/leaks"), decontamination.clean(docs, benchmark, block_words=1)):
        assert left.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [(1, "same id"), (2, None), (None, "no id")]


def test_toxicity_is_learnt_from_document_labels(spark, documents):
    # "zork" and "blarg" stand in for insults.
    rows, labels = [], []
    for i in range(600):
        sentences = [prose(8) for _ in range(RNG.randrange(1, 12))]
        if toxic := i % 5 == 0:
            sentences.insert(RNG.randrange(len(sentences) + 1), f"{prose(3)} {RNG.choice(['Zork', 'blarg'])}! {prose(2)}")
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, ""), (1002, "Fine. You zork! Fine."), (None, "fine")]
    docs = documents(rows)
    model = toxicity.train(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == toxic for i, toxic in labels[400:])
    assert (found[1000].predicted, found[1001].predicted, found[1002].predicted) == (0, 0, 1)
    assert found[1002].worst_sentence == 6
    kept = toxicity.accepted(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in found.values())


def test_shards_are_even_and_steady(documents):
    names = [f"s{i}" for i in range(7)]
    table = sharding.lookup_table(names, 1009)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 1009 * 0.15
    placed = sharding.place(documents([(i, "x") for i in range(50)] + [(None, str(i)) for i in range(50)] + [(None, None)]), names).collect()
    assert len(placed) == 101 and len({r.shard for r in placed if r.doc_id is None}) > 3


def test_pairs_share_their_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello <|im_end|>"), (1, 2, "user", "more?")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "yes"), (2, 0, "user", None), (3, 0, "user", "alone"), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "no"), (1, 4, "user", "why"), (2, 0, "user", "")], schema)
    found = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 2}
    row = found[1]
    assert row.prompt_turns == 3 and row.prompt.count("<|im_end|>") == 3
    assert [s.text for s in row.chosen if s.learn] == ["yes<|im_end|>"]
    assert [s.text for s in row.rejected if s.learn] == ["no<|im_end|>"]
    assert "".join(s.text for s in row.rejected).endswith("<|im_start|>user\nwhy<|im_end|>\n")
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
