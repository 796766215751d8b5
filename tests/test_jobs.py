"""Jobs without a DuckDB statement, checked by their laws and by brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewright import jobs
from ridewright.plans import checks, producer
from ridewright.plans.producer import encode_labels
from ridewright.plans.staging import parse_messages
from ridewright.sources import landing
from ridewright.sources.tables import dataset_path, read_dataset

from rows import difference


def test_landing_lands_found_names_then_fails_naming_missing(spark, small_folder, scratch_dir):
    manifest = landing.read_manifest(spark, dataset_path(small_folder, "dataset_manifest"))
    with pytest.raises(landing.MissingDatasets) as failure:
        landing.land_datasets(spark, manifest, small_folder, scratch_dir)
    assert set(failure.value.names) == {"ride_archive_2024", "vehicle_classes"}
    landed = landing.read_json_dataset(spark, f"{scratch_dir}/city_map", schema="city_id bigint, city string, state string, region string, updated_at string")
    assert difference(landed.collect(), read_dataset(spark, small_folder, "city_map").collect()) == ""
    report = {r["file"]: (r["landed"], r["rows"]) for r in jobs.land_listed_datasets(spark, small_folder).collect()}
    assert report["city_map"] == (True, read_dataset(spark, small_folder, "city_map").count())
    assert report["vehicle_classes"] == (False, None)
    assert len(report) == 9


def test_lookup_loads_append_and_history_loads_once(spark, small_folder, scratch_dir):
    snapshot = read_dataset(spark, small_folder, "vehicle_make_map")
    first = landing.append_snapshot(snapshot, f"{scratch_dir}/make")
    second = landing.append_snapshot(snapshot, f"{scratch_dir}/make")
    assert second == (first[0], 2 * first[1])
    history = read_dataset(spark, small_folder, "ride_history")
    assert landing.load_once(history, f"{scratch_dir}/history") is True
    assert landing.load_once(history.limit(3), f"{scratch_dir}/history") is False
    assert difference(spark.read.parquet(f"{scratch_dir}/history").collect(), history.collect()) == ""
    report = jobs.load_lookup_snapshots(spark, small_folder).collect()
    assert all(r["rows_loaded"] == r["rows_total"] > 0 for r in report) and len(report) == 6


def test_distinct_passenger_estimate_is_within_bounds(spark, medium_folder):
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.distinct_passengers_approx(spark, medium_folder).collect()}
    stage = jobs.stage_rides(spark, medium_folder)
    exact = stage.groupBy("pickup_city_id", F.trunc(F.to_date("booking_timestamp"), "month")).agg(
        F.count(F.lit(1)), F.countDistinct("passenger_id")
    )
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact.collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k][1] - exact[k][1]) / max(exact[k][1], 1) for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_preview_is_a_sub_multiset_of_staging(spark, small_folder):
    preview = jobs.preview_rides(spark, small_folder).collect()
    staged = jobs.stage_rides(spark, small_folder).collect()
    assert len(preview) == 5
    from rows import normalised

    assert not (normalised(preview) - normalised(staged))


def test_query_time_stamp(spark, small_folder):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = jobs.stamp_query_time(spark, small_folder).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r["run_ts"] for r in rows}
    assert len(stamps) == 1 and before <= stamps.pop() <= after


def test_published_messages_parse_back_to_staged_rows(spark, small_folder):
    messages = jobs.publish_ride_events(spark, small_folder).select("key", F.encode("value", "UTF-8").alias("value"))
    assert messages.where(F.col("key").isNotNull()).count() == 0
    back = parse_messages(messages)
    assert difference(back.collect(), jobs.stage_rides(spark, small_folder).collect()) == ""


def test_history_schema_reads_the_table_schema(spark, small_folder):
    rows = jobs.history_schema(spark, small_folder).collect()
    assert len(rows) == 43 and rows[32]["column_name"] == "booking_timestamp" and rows[32]["data_type"] == "string"


def test_label_encoding_fails_on_unknown_label(spark, small_folder):
    data = jobs.RideData(spark, small_folder)
    # Made-up label for the test.
    obt = data.obt().limit(1).withColumn("vehicle_make", F.lit("No Such Make"))
    with pytest.raises(Exception):
        encode_labels(obt, data.lookups).collect()


def test_city_version_questions(spark, medium_folder):
    location = jobs.build_dim_location(spark, medium_folder).collect()
    current = jobs.current_city_version(spark, medium_folder).collect()
    cities = {r["pickup_city_id"] for r in location}
    assert len(current) == len(cities) and all(r["__END_AT"] is None for r in current)
    history = jobs.city_version_history(spark, medium_folder).collect()
    assert [r["version_number"] for r in history] == list(range(1, len(history) + 1))
    assert all(a["__END_AT"] == b["__START_AT"] for a, b in zip(history, history[1:]))
    newest = jobs.city_versions_newest_first(spark, medium_folder).collect()
    assert [r["city_updated_at"] for r in newest] == sorted((r["city_updated_at"] for r in newest), reverse=True)
    facts = jobs.build_fact_rides(spark, medium_folder).count()
    assert jobs.fact_current_region(spark, medium_folder).count() == facts


def test_strict_staging_fails_on_unparseable_booking_text(spark, small_folder):
    from ridewright.plans.staging import stage_rides

    history = read_dataset(spark, small_folder, "ride_history")
    messages = read_dataset(spark, small_folder, "ride_messages")
    lenient = stage_rides(history, messages)
    assert lenient.count() == history.count() + messages.count()
    # Made-up unparseable booking text for the test.
    bad = history.limit(1).withColumn("booking_timestamp", F.lit("31/01/2026 08:15"))
    with pytest.raises(Exception):
        stage_rides(bad, messages.limit(0), strict=True).collect()


def test_command_line_lists_every_job():
    from ridewright.__main__ import available_jobs

    assert {"fact_current_region", "refresh_star_schema", "stage_rides"} <= set(available_jobs())


def test_landed_files_load_into_raw_tables(spark, small_folder, scratch_dir):
    from ridewright.schemas import DATASET_SCHEMAS

    listed = landing.read_manifest(spark, dataset_path(small_folder, "dataset_manifest"))
    manifest = listed.union(spark.createDataFrame([("ride_messages",)], "file string"))
    report = landing.land_datasets(spark, manifest, small_folder, f"{scratch_dir}/landing", fail_on_missing=False)
    for _ in range(2):  # a second run appends the lookups again and loads nothing else twice
        loads = landing.load_landed_datasets(
            spark, report, f"{scratch_dir}/landing", f"{scratch_dir}/raw", DATASET_SCHEMAS
        ).collect()
    counts = {r["table_name"]: (r["rows_loaded"], r["rows_total"]) for r in loads}
    city = read_dataset(spark, small_folder, "city_map")
    history = read_dataset(spark, small_folder, "ride_history")
    assert counts["city_map"] == (city.count(), 2 * city.count())
    assert counts["ride_history"] == (0, history.count())
    assert counts["ride_messages"] == (0, read_dataset(spark, small_folder, "ride_messages").count())
    assert difference(spark.read.parquet(f"{scratch_dir}/raw/ride_history").collect(), history.collect()) == ""
    assert difference(spark.read.parquet(f"{scratch_dir}/raw/city_map").collect(), city.union(city).collect()) == ""


def test_write_once_refuses_a_folder_left_by_an_interrupted_write(spark, small_folder, scratch_dir):
    import os

    history = read_dataset(spark, small_folder, "ride_history")
    partial = f"{scratch_dir}/partial"
    os.makedirs(f"{partial}/_temporary")  # what an interrupted write leaves behind
    with pytest.raises(landing.UnfinishedTable):
        landing.load_once(history, partial)
    finished = f"{scratch_dir}/finished"
    assert landing.load_once(history, finished) is True
    assert landing.write_completed(spark, finished) and not landing.write_completed(spark, partial)
    assert landing.load_once(history, finished) is False


def test_shared_folder_comes_from_the_session(spark):
    from ridewright.session import run_dir, shared_dir

    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_dir(spark, "job").startswith(shared_dir(spark) + "/job-")


def test_schema_drift_equals_counting_in_python(spark, small_folder):
    import json

    columns = spark.read.parquet(dataset_path(small_folder, "ride_history")).schema
    # Made-up values of every kind besides the captured ones.
    texts = ['{"ride_id":1,"rating":"5"}', '{"pickup_city_id":1.0,"rating":1}', '{"pickup_city_id":1e2}', '{"pickup_city_id":9223372036854775808}']
    texts += ['{"pickup_city_id":null,"Ride_ID":"x","ride_id":{"a":1}}', "{} x", "[{}]", "null", "", " {} ", '{"tip_amount":true,"new":[1]}']
    captured = read_dataset(spark, small_folder, "ride_messages").select("value")
    messages = captured.union(spark.createDataFrame([(t.encode(),) for t in texts], "value binary")).union(captured.limit(0))

    found, objects = {f.name: [f.dataType.simpleString(), 0, 0] for f in columns.fields}, 0
    for row in messages.collect():
        try:
            value = json.loads(bytes(row.value or b"")) if row.value is not None else None
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        objects += 1
        for name, content in value.items():
            field = found.setdefault(name, [None, 0, None])
            field[1] += 1
            if field[0] and content is not None:
                number = isinstance(content, (int, float)) and not isinstance(content, bool)
                whole = number and isinstance(content, int) and -(2**63) <= content < 2**63
                field[2] += not {"string": isinstance(content, str), "double": number, "bigint": whole}[field[0]]
    expected = [(name, kind, present, objects - present, wrong) for name, (kind, present, wrong) in found.items()]
    assert difference(checks.schema_drift(messages, columns).collect(), expected) == ""


def test_ride_timeline_derives_times_and_flags_disagreement(spark):
    rides = spark.createDataFrame(
        [
            ("a", "2026-03-01T10:00:00", 30, "2026-03-01T10:30:00", "2026-03-01T09:51:30"),
            ("b", "2026-12-31T23:50:00", 20, "2027-01-01T00:11:00", "2026-12-31T23:52:30"),  # wrong dropoff, booked late
            ("c", None, 20, "2027-01-01T00:11:00", None),
        ],
        "ride_id string, pickup_timestamp string, duration_minutes bigint, dropoff_timestamp string, booking_timestamp string",
    )
    found = [tuple(row) for row in producer.timeline(rides).orderBy("ride_id").collect()]
    assert found == [
        ("a", dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 30), 8, True),
        ("b", dt.datetime(2026, 12, 31, 23, 50), dt.datetime(2027, 1, 1, 0, 10), -3, False),
        ("c", None, None, None, None),
    ]


def test_sound_and_bad_payloads_are_stored_side_by_side(spark, small_folder, monkeypatch):
    steps = []
    for name in ("append_stream", "run_to_end"):
        real = getattr(jobs.flows, name)
        monkeypatch.setattr(jobs.flows, name, lambda *args, name=name, real=real: steps.append(name) or real(*args))
    jobs.quarantine_bad_payloads(spark, small_folder)
    assert steps == ["append_stream", "append_stream", "run_to_end", "run_to_end"]
