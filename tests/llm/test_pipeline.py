"""Stages of the corpus pipeline keep the right rows, also without usable ids."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_equal_texts_stays_whatever_the_ids(spark):
    rows = [(-1, "x"), (None, "x"), (None, "y"), (None, "y"), (3, "z  z"), (4, "z z"), (5, "a"), (5, "a"), (5, "b"), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, text, "mine") for i, text in rows], "doc_id long, text string, doc_key string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    found = left.collect()
    assert {row.doc_key for row in found} == {"mine"}
    assert sorted(" ".join((row.text or "").split()) for row in found) == ["", "a", "b", "x", "y", "z z"]
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), "").collect() == []
