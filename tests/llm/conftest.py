"""Helpers of the corpus tests: small documents tables, built by each test."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with the corpus's other columns."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", "src", len(text or "")) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    return build
