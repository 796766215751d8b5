"""Small hand-built cases for the operators and column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewright.functions.numbers import fare_columns, round_half_even
from ridewright.functions.payload import encode_ride, payload_problem
from ridewright.functions.text import capitalize_first, one_line
from ridewright.functions.timestamps import format_iso, parse_instant, parse_ride_time
from ridewright.operators.cdc import apply_scd1, apply_scd2
from ridewright.operators.dedup import ascending_nulls_last, first_per_key
from ridewright.operators.denormalize import SpecEntry, denormalize
from ridewright.plans.staging import parse_messages
from ridewright.schemas import RIDE_COLUMNS, RIDE_SCHEMA

from rows import difference

CHANGE_BATCHES = [
    [(1, "A", 10), (2, "X", 10)],
    [(1, "C", 30)],
    [(1, "B", 20), (1, "C", 30), (2, "X", 40)],
]


def _changes(spark, rows):
    return spark.createDataFrame(rows, "key int, value string, seq int")


def test_scd1_latest_wins_for_any_batching(spark):
    order = [F.col("seq").desc(), *ascending_nulls_last(["value"])]
    stored = None
    for batch in CHANGE_BATCHES:
        stored = apply_scd1(stored, _changes(spark, batch), ["key"], order)
    assert difference(stored.collect(), [(1, "C", 30), (2, "X", 40)]) == ""
    once = apply_scd1(None, _changes(spark, [r for b in reversed(CHANGE_BATCHES) for r in b]), ["key"], order)
    assert difference(once.collect(), [(1, "C", 30), (2, "X", 40)]) == ""


def test_scd1_first_wins_when_ordered_ascending(spark):
    order = ascending_nulls_last(["seq", "value"])
    stored = None
    for batch in CHANGE_BATCHES:
        stored = apply_scd1(stored, _changes(spark, batch), ["key"], order)
    assert difference(stored.collect(), [(1, "A", 10), (2, "X", 10)]) == ""


def test_scd2_versions_tile_each_key(spark):
    stored = None
    for batch in CHANGE_BATCHES:
        stored = apply_scd2(stored, _changes(spark, batch), ["key"], "seq", ["value"], "start", "end")
    got = stored.select("key", "value", "start", "end").collect()
    expected = [(1, "A", 10, 20), (1, "B", 20, 30), (1, "C", 30, None), (2, "X", 10, 40), (2, "X", 40, None)]
    assert difference(got, expected) == ""
    replay = apply_scd2(stored, _changes(spark, CHANGE_BATCHES[2]), ["key"], "seq", ["value"], "start", "end")
    assert difference(replay.select("key", "value", "start", "end").collect(), expected) == ""


def test_cdc_sets_aside_unaddressable_rows(spark):
    changes = spark.createDataFrame([(None, "A", 1), (3, "B", None), (3, "C", 5)], "key int, value string, seq int")
    scd1 = apply_scd1(None, changes, ["key"], ascending_nulls_last(["seq"]))
    assert difference(scd1.collect(), [(3, "C", 5)]) == ""
    scd2 = apply_scd2(None, changes, ["key"], "seq", ["value"])
    assert scd2.count() == 1


def test_first_per_key_groups_nulls_together_and_orders_nulls_last(spark):
    df = spark.createDataFrame([(None, None), (None, 2), ("a", None), ("a", 1)], "k string, v int")
    got = first_per_key(df, ["k"], ascending_nulls_last(["v"])).collect()
    assert difference(got, [(None, 2), ("a", 1)]) == ""


@pytest.mark.parametrize(
    "miles,minutes,surge,tip,expected",
    [
        (10.0, 20, 1.5, 2.0, (17.5, 7.0, 40.5, 42.5)),
        (0.5, 5, 1.0, 0.0, (0.88, 1.75, 5.13, 5.13)),
        (1.5, 5, 1.0, 1.0, (2.62, 1.75, 6.87, 7.87)),
        (50.0, 120, 2.5, 20.0, (87.5, 42.0, 330.0, 350.0)),
    ],
)
def test_fares_round_like_the_producer(spark, miles, minutes, surge, tip, expected):
    df = spark.createDataFrame([(miles, minutes, surge, tip)], "distance_miles double, duration_minutes bigint, surge_multiplier double, tip_amount double")
    fares = fare_columns()
    row = df.select(*[fares[c] for c in ("distance_fare", "time_fare", "subtotal", "total_fare")]).first()
    assert tuple(row) == expected


def test_rounding_matches_python_round_on_every_distance(spark):
    values = [(50 + i) / 100 * 1.75 for i in range(4951)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_ride_time_parsing(spark):
    cases = [
        ("2026-01-20T01:20:39.475490", dt.datetime(2026, 1, 20, 1, 20, 39, 475490)),
        ("2026-01-20 01:20:39", dt.datetime(2026, 1, 20, 1, 20, 39)),
        ("2026-01-20T01:20:39.5Z", dt.datetime(2026, 1, 20, 1, 20, 39, 500000)),
        ("2026-02-30T01:00:00", None),
        ("2026-13-01T00:00:00", None),
        ("31/01/2026 08:15", None),
        ("yesterday", None),
        ("", None),
        ("2026-01-20", None),
        ("2026-01-20T01:20:39\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_ride_time("t")).collect()]
    assert got == [e for _, e in cases]
    with pytest.raises(Exception):
        spark.createDataFrame([("n/a",)], "t string").select(parse_ride_time("t", strict=True)).collect()


def test_instant_with_offset_is_expressed_in_utc(spark):
    df = spark.createDataFrame([("2026-02-23T02:00:35.000+02:00",), ("bad",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_instant("t")).collect()] == [dt.datetime(2026, 2, 23, 0, 0, 35), None, None]


def test_iso_format_drops_zero_fraction_and_reads_back(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 4, 5, 6, 7, 120000),), (dt.datetime(2026, 3, 4, 5, 6, 7),), (None,)], "ts timestamp"
    )
    texts = [r[0] for r in df.select(format_iso("ts")).collect()]
    assert texts == ["2026-03-04T05:06:07.120000", "2026-03-04T05:06:07", None]
    back = df.select(parse_ride_time(format_iso("ts")).alias("b"), "ts").where("b <=> ts").count()
    assert back == 3


def test_text_clean_up(spark):
    df = spark.createDataFrame([("ember ROSE",), ("",), (" lead",), (None,), ("a\n\nb",)], "t string")
    assert [r[0] for r in df.select(capitalize_first("t")).collect()] == ["Ember rose", "", " lead", None, "A\n\nb"]
    assert [r[0] for r in df.select(one_line("t")).collect()] == ["ember ROSE", "", " lead", None, "a, , b"]


def test_payload_problems(spark):
    values = [None, b"", b"null", b"{}", b'{"ride_id": "', b"not json", b"[1]", b'  {"a": 1}  ', b'"text"',
              b'{"a": 1} x', b'{"a": 1}{"a": 2}', b"{'a': 1}", b'{"a": 1}]', b"   ", b'{"a": NaN}',
              b'{"a": 1},{}]', b'{"a": 1},0]', b'{"a": 1},{}] junk {}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    reasons = [r[0] for r in df.select(payload_problem("value")).collect()]
    assert reasons == ["null", "empty", "not_object", None, "invalid", "invalid", "not_object", None, "not_object",
                       "invalid", "invalid", "invalid", "invalid", "invalid", "invalid",
                       "invalid", "invalid", "invalid"]


def test_message_parsing_is_permissive(spark):
    # Made-up payloads for the test: one clean, one mistyped, one wrongly cased, one array.
    values = [
        b'{"ride_id": "r1", "vehicle_type_id": 3, "booking_timestamp": "2026-01-20T01:20:39.000001"}',
        b'{"ride_id": "r2", "vehicle_type_id": "17", "pickup_city_id": 1.5, "booking_timestamp": "bad"}',
        b'{"Ride_ID": "r3", "extra": 1}',
        b'[{"ride_id": "r4"}]',
        b'{"ride_id": "r5"} trailing text',
        b'{"ride_id": "r6"},{}]',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = parse_messages(df).select("ride_id", "vehicle_type_id", "pickup_city_id", "booking_timestamp").collect()
    assert [tuple(r) for r in rows] == [
        ("r1", 3, None, dt.datetime(2026, 1, 20, 1, 20, 39, 1)),
        ("r2", None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_json_encoding_round_trips_rides(spark):
    row = [None] * len(RIDE_COLUMNS)
    row[0] = "r1"
    row[RIDE_COLUMNS.index("booking_timestamp")] = dt.datetime(2026, 1, 2, 3, 4, 5, 600)
    row[RIDE_COLUMNS.index("distance_miles")] = 12.34
    rides = spark.createDataFrame([tuple(row)], RIDE_SCHEMA)
    msgs = rides.select(F.encode(encode_ride(), "UTF-8").alias("value"))
    text = msgs.select(F.col("value").cast("string")).first()[0]
    assert '"rating":null' in text and '"booking_timestamp":"2026-01-02T03:04:05.000600"' in text
    back = parse_messages(msgs)
    assert difference(back.collect(), rides.collect()) == ""


def test_spec_predicates_on_any_single_entry(spark):
    base = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, None)], "id int, miles double")
    extra = spark.createDataFrame([(1, True), (2, False)], "id int, card boolean")

    def run(base_where=None, extra_where=None):
        spec = [
            SpecEntry(base, "b", ["b.id", "b.miles"], where=base_where),
            SpecEntry(extra, "e", ["e.card"], on="b.id = e.id", where=extra_where),
        ]
        return sorted(tuple(r) for r in denormalize(spec).collect())

    assert run() == [(1, 10.0, True), (2, 5.0, False), (3, None, None)]
    assert run(base_where="b.miles >= 10") == [(1, 10.0, True)]
    assert run(extra_where="e.card = true") == [(1, 10.0, True)]
    assert run("b.miles >= 10", "e.card = false") == []


def test_upsert_target_stores_only_winners_and_compacts(spark, scratch_dir):
    from ridewright.operators.dedup import first_per_key
    from ridewright.streaming.changes import UpsertTarget

    def opened():
        order = [F.col("seq").desc(), *ascending_nulls_last(["value"])]
        return UpsertTarget(spark, f"{scratch_dir}/target", lambda rows: rows, lambda rows: first_per_key(rows, ["key"], order), lambda rows: rows)

    target, full = opened(), None
    assert target.current() is None
    for number, batch in enumerate([*CHANGE_BATCHES, [(None, "N", 1), (3, "Z", 5), (3, "Y", 4)], [(None, "M", 2)]]):
        target.apply(_changes(spark, batch), number)
        full = apply_scd1(full, _changes(spark, batch), ["key"], [F.col("seq").desc(), F.col("value")], null_keys_are_values=True)
        assert difference(target.current().collect(), full.collect()) == ""
        stored = spark.read.parquet(f"{scratch_dir}/target/batch={number}")
        assert stored.count() == len({row[0] for row in batch})  # its own keys, not the table's
    expected = [(1, "C", 30), (2, "X", 40), (None, "M", 2), (3, "Z", 5)]
    target.compact()
    for table in (target, opened()):  # a restarted one finds the compaction too
        assert difference(table.current().collect(), expected) == ""
        assert table.stored().count() == len(expected)
        table.apply(_changes(spark, [(1, "ignored", 99)]), 0)  # replayed
    target.apply(_changes(spark, [(1, "D", 50)]), number + 1)
    assert difference(opened().current().collect(), [(1, "D", 50), *expected[1:]]) == ""


def test_overlapping_rides_equal_a_comparison_of_all_pairs(spark):
    import datetime as dt
    import random

    from ridewright.plans.checks import overlapping_rides

    rng, rides = random.Random(1), []
    for n in range(160):  # made-up rides; some last months
        start = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=5 * rng.randrange(2000))
        length = dt.timedelta(minutes=rng.choice([0, -5, 5, 30, 60, 120, 121, 60_000]))
        rides.append((f"r{n:03}", rng.choice(["busy", "busy", "other"]), start, start + length))
    table = spark.createDataFrame([(r, d, a.isoformat(), b.isoformat()) for r, d, a, b in rides], "ride_id string, driver_id string, pickup_timestamp string, dropoff_timestamp string")
    real = sorted((ride for ride in rides if ride[3] > ride[2]), key=lambda ride: (ride[2], ride[0]))
    expected = [
        (a[1], a[0], b[0], b[2], min(a[3], b[3])) for i, a in enumerate(real) for b in real[i + 1 :] if a[1] == b[1] and b[2] < a[3]
    ]
    assert difference(overlapping_rides(table).collect(), expected) == ""
    assert overlapping_rides(table.limit(0)).collect() == []
