"""CDC merges give the same table for any order, batching or replay of the changes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridewright.operators.cdc import apply_scd1, apply_scd2, changed_versions
from ridewright.operators.dedup import ascending_nulls_last

from rows import difference

change = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]), st.integers(0, 6))
changes = st.lists(change, min_size=1, max_size=12)
splits = st.lists(st.integers(0, 12), max_size=3)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _batches(rows, cuts):
    bounds = sorted({0, len(rows), *[c % (len(rows) + 1) for c in cuts]})
    return [rows[a:b] for a, b in zip(bounds, bounds[1:])]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "key int, value string, seq int")


def _latest_wins(rows):
    best = {}
    for key, value, seq in rows:
        if key is None:
            continue
        rank = (-seq, value is None, value or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, value, seq))
    return [row for _, row in best.values()]


def _history(rows):
    versions = {}
    for key, value, seq in rows:
        if key is None:
            continue
        rank = (value is None, value or "")
        if (key, seq) not in versions or rank < versions[(key, seq)][0]:
            versions[(key, seq)] = (rank, value)
    out = []
    for (key, seq), (_, value) in versions.items():
        later = [s for (k, s) in versions if k == key and s > seq]
        out.append((key, value, seq, min(later) if later else None))
    return out


@SETTINGS
@given(rows=changes, cuts=splits)
def test_scd1_is_independent_of_batching(spark, rows, cuts):
    order = [F.col("seq").desc(), *ascending_nulls_last(["value"])]
    stored = winners = None
    for batch in _batches(rows, cuts):
        stored = apply_scd1(stored, _frame(spark, batch), ["key"], order)
        own = apply_scd1(None, _frame(spark, batch), ["key"], order)
        winners = own if winners is None else winners.union(own)
    replayed = apply_scd1(stored, _frame(spark, rows[::-1]), ["key"], order)
    expected = _latest_wins(rows)
    assert difference(stored.collect(), expected) == ""
    # Merging only each batch's winners gives the same.
    assert difference(apply_scd1(None, winners, ["key"], order).collect(), expected) == ""
    assert difference(replayed.collect(), expected) == ""


@SETTINGS
@given(rows=changes, cuts=splits)
def test_scd2_is_independent_of_batching(spark, rows, cuts):
    stored = None
    for batch in _batches(rows[::-1], cuts):
        stored = apply_scd2(stored, _frame(spark, batch), ["key"], "seq", ["value"], "start", "end")
    got = stored.select("key", "value", "seq", "end").collect()
    assert difference(got, _history(rows)) == ""


@SETTINGS
@given(rows=changes)
def test_versions_open_only_on_change(spark, rows):
    first = {}
    for key, value, seq in rows:
        if key is not None and seq is not None:
            old = first.get((key, seq), value)
            first[(key, seq)] = min(old, value, key=lambda v: (v is None, v or ""))
    opened = []
    for key, seq in sorted(first):
        if not opened or opened[-1][0] != key or opened[-1][1] != first[(key, seq)]:
            opened.append((key, first[(key, seq)], seq))
    expected = [(*row, after[2] if after and after[0] == row[0] else None) for row, after in zip(opened, [*opened[1:], None])]
    one_each = spark.createDataFrame([(k, v, s) for (k, s), v in first.items()], "key int, value string, seq int")
    got = changed_versions(one_each, ["key"], "seq", ["value"], "start", "end").select("key", "value", "start", "end")
    assert difference(got.collect(), expected) == ""
