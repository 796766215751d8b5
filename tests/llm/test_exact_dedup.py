"""Exact duplicates against grouping by the whole normalised text."""

from __future__ import annotations

import hashlib
import re

import pytest

from ridewright.llm.exact_dedup import chunks, exact_duplicates

LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(5000))


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_groups_equal_texts(documents, digest_bytes):
    # Digests of one byte clash, so chunks have to be told apart by their content.
    rows = [(5, "a  b"), (3, "a\n\tb"), (4, "a b "), (9, None), (8, ""), (7, LONG), (2, LONG.replace(" ", "\n")), (6, LONG + " x"), (1, "é")]
    rows += [(100 + i, f"text {i} {LONG[i * 50 : i * 50 + 4000]}") for i in range(40)]
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows}
    same = {i: [k for k in texts if texts[k] == texts[i]] for i in texts}
    found = {r.doc_id: r for r in exact_duplicates(documents(rows), digest_bytes).collect()}
    assert len(found) == len(rows)
    for i, group in same.items():
        digest = hashlib.sha256(texts[i].encode()).hexdigest()
        assert tuple(found[i]) == (i, min(group), len(group), i == min(group), digest)


def test_one_of_repeated_and_unnamed_rows_stays(documents):
    found = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, False), (0, 2, True), (1, 3, False), (1, 3, False), (1, 3, True),
    ]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_chunks_depend_on_content_only():
    whole, none, moved = chunks([LONG.encode(), b"", b"something else before " + LONG.encode()])
    assert none == []
    assert b"".join(whole) == LONG.encode()
    assert len(whole) > 3 and whole[1:] == moved[-len(whole) + 1 :]
