"""The streaming refresh over several micro-batches equals the batch definitions,
and running it again or replaying a batch changes nothing."""

from __future__ import annotations

import os

from ridewright import jobs
from ridewright.sources.tables import read_dataset
from ridewright.sources.topic import read_captured_topic
from ridewright.streaming.refresh import RefreshLayout, refresh_star_schema

from rows import difference

BATCH_FILES = 4


def _tables(writer):
    return {name: df.collect() for name, df in writer.tables().items()}


def _run(spark, folder, root):
    layout = RefreshLayout(root)
    topic = layout.path("topic")
    if not os.path.exists(topic):
        # Several files, one per micro-batch, so that merges really span batches.
        read_dataset(spark, folder, "ride_messages").repartition(BATCH_FILES).write.parquet(topic)
        read_dataset(spark, folder, "ride_history").repartition(BATCH_FILES).write.parquet(
            layout.path("raw_ride_history")
        )
    return refresh_star_schema(
        spark, folder, root, max_files_per_trigger=1, topic_stream=read_captured_topic(spark, topic, 1)
    )


def test_refresh_equals_batch_and_survives_rerun(spark, small_folder, scratch_dir):
    writer = _run(spark, small_folder, scratch_dir)
    batches = writer.targets["fact"].batches()
    assert len(batches) > 1, "the refresh should have run several micro-batches"
    expected = {
        "dim_passenger": jobs.build_dim_passenger,
        "dim_driver": jobs.build_dim_driver,
        "dim_vehicle": jobs.build_dim_vehicle,
        "dim_payment": jobs.build_dim_payment,
        "dim_booking": jobs.build_dim_booking,
        "dim_location": jobs.build_dim_location,
        "fact": jobs.build_fact_rides,
    }
    first = _tables(writer)
    for name, job in expected.items():
        assert difference(first[name], job(spark, small_folder).collect()) == "", name

    staged = spark.read.parquet(RefreshLayout(scratch_dir).path("stg_rides"))
    assert difference(staged.collect(), jobs.stage_rides(spark, small_folder).collect()) == ""

    # A second run finds nothing new: every table is unchanged.
    again = _tables(_run(spark, small_folder, scratch_dir))
    for name in expected:
        assert difference(again[name], first[name]) == "", name


def test_replayed_batch_changes_nothing(spark, small_folder, scratch_dir):
    from ridewright.streaming.star_refresh import StarSchemaRefresh

    writer = _run(spark, small_folder, scratch_dir)
    before = _tables(writer)
    obt = spark.read.parquet(RefreshLayout(scratch_dir).path("silver_obt"))
    last = writer.targets["fact"].batches()[-1]
    restarted = StarSchemaRefresh(spark, writer.root, lambda: read_dataset(spark, small_folder, "city_map"))
    restarted(obt.limit(50), last)  # a restart replays the last batch: already applied, skipped
    for name, rows in _tables(restarted).items():
        assert difference(rows, before[name]) == "", name
    restarted(obt, last + 1)  # every ride again as a new batch: merges change nothing
    for name, rows in _tables(restarted).items():
        assert difference(rows, before[name]) == "", name
    assert set(restarted.register_views()) == set(before)
    assert spark.sql("SELECT count(*) FROM fact").first()[0] == len(before["fact"])
    quarantined = spark.read.parquet(RefreshLayout(scratch_dir).path("quarantine"))
    assert difference(quarantined.collect(), jobs.quarantine_bad_payloads(spark, small_folder).collect()) == ""


def test_latest_driver_upsert_stream_equals_batch(spark, small_folder, scratch_dir):
    from ridewright.schemas import RIDE_SCHEMA
    from ridewright.streaming.flows import run_to_end, stream_table
    from ridewright.streaming.star_refresh import latest_driver_merge, merge_stream

    staged_path = f"{scratch_dir}/staged"
    jobs.stage_rides(spark, small_folder).repartition(BATCH_FILES).write.parquet(staged_path)
    merge = latest_driver_merge(spark, f"{scratch_dir}/drivers")
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        stream = stream_table(spark, staged_path, RIDE_SCHEMA, max_files_per_trigger=1)
        run_to_end(merge_stream(stream, merge, f"{scratch_dir}/_cp/drivers"))
    assert len(merge.batches()) == BATCH_FILES
    assert difference(merge.current().collect(), jobs.driver_latest_scd1(spark, small_folder).collect()) == ""


def test_ride_dedup_and_city_feed_streams_equal_batch(spark, small_folder, scratch_dir):
    from ridewright.schemas import RIDE_SCHEMA
    from ridewright.streaming.flows import run_to_end, stream_table
    from ridewright.streaming.star_refresh import city_change_feed, merge_stream, ride_dedup

    staged_path = f"{scratch_dir}/staged"
    jobs.stage_rides(spark, small_folder).repartition(BATCH_FILES).write.parquet(staged_path)
    dedup = ride_dedup(spark, f"{scratch_dir}/dedup")
    feed = city_change_feed(spark, f"{scratch_dir}/feed", lambda: read_dataset(spark, small_folder, "city_map"))
    for merge, name in ((dedup, "dedup"), (feed, "feed")):
        stream = stream_table(spark, staged_path, RIDE_SCHEMA, max_files_per_trigger=1)
        run_to_end(merge_stream(stream, merge, f"{scratch_dir}/_cp/{name}"))
        assert len(merge.batches()) > 1
    assert difference(dedup.current().collect(), jobs.dedup_ride_stream(spark, small_folder).collect()) == ""
    assert difference(feed.current().collect(), jobs.city_change_feed(spark, small_folder).collect()) == ""


def test_refresh_picks_up_messages_arriving_between_runs(spark, small_folder, scratch_dir):
    layout = RefreshLayout(scratch_dir)
    messages = read_dataset(spark, small_folder, "ride_messages")
    early, late = messages.where("offset % 2 = 0"), messages.where("offset % 2 = 1")
    topic = layout.path("topic")
    early.repartition(2).write.parquet(topic)
    read_dataset(spark, small_folder, "ride_history").repartition(2).write.parquet(layout.path("raw_ride_history"))

    def run():
        return refresh_star_schema(
            spark, small_folder, scratch_dir, max_files_per_trigger=1, topic_stream=read_captured_topic(spark, topic, 1)
        )

    first = run()
    partial_facts = first.tables()["fact"].count()
    late.repartition(2).write.mode("append").parquet(topic)  # the rest of the topic arrives later
    second = run()
    assert second.tables()["fact"].count() > partial_facts
    expected = {
        "dim_booking": jobs.build_dim_booking,
        "dim_location": jobs.build_dim_location,
        "fact": jobs.build_fact_rides,
    }
    tables = second.tables()
    for name, job in expected.items():
        assert difference(tables[name].collect(), job(spark, small_folder).collect()) == "", name


def test_unfinished_batch_is_ignored_and_replaced(spark, scratch_dir):
    from ridewright.streaming.changes import UpsertTarget

    def opened():
        return UpsertTarget(spark, f"{scratch_dir}/target", *[lambda rows: rows] * 3)

    opened().apply(spark.createDataFrame([(1,)], "x int"), 0)
    # What a failure during batch 1's write leaves: an attempt folder without its marker.
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{scratch_dir}/target/batch=1/attempt=0abc")
    os.remove(f"{scratch_dir}/target/batch=1/attempt=0abc/_SUCCESS")
    restarted = opened()
    assert restarted.batches() == [0]
    restarted.apply(spark.createDataFrame([(2,)], "x int"), 1)
    assert sorted(r[0] for r in opened().current().collect()) == [1, 2]


def test_late_booking_splits_a_drivers_version(spark, scratch_dir):
    from ridewright.schemas import RIDE_SCHEMA
    from ridewright.streaming.star_refresh import driver_history

    def rides(*rows):  # made-up drivers
        table = spark.createDataFrame(rows, "driver_id string, driver_phone string, booking_timestamp string")
        missing = [c for c in RIDE_SCHEMA.names if c not in table.columns]
        return table.selectExpr("* except (booking_timestamp)", "timestamp(booking_timestamp) AS booking_timestamp", *(f"null AS {c}" for c in missing))

    history = driver_history(spark, f"{scratch_dir}/history")
    history.apply(rides(("d", "1", "2026-01-01"), ("d", "1", "2026-01-09"), ("d", None, "2026-02-01")), 0)
    assert history.current().count() == 2
    history.apply(rides(("d", "2", "2026-01-05"), (None, "3", "2026-01-05"), ("d", "3", None)), 1)
    found = [(r.driver_phone, str(r["__START_AT"])[:10], str(r["__END_AT"])[:10]) for r in history.current().orderBy("__START_AT").collect()]
    days = ["2026-01-01", "2026-01-05", "2026-01-09", "2026-02-01", "None"]
    assert found == list(zip(["1", "2", "1", None], days, days[1:]))


def test_later_lookup_load_reaches_the_next_runs_rides(spark, small_folder, scratch_dir):
    from ridewright.streaming.refresh import load_lookups, loaded_lookups

    layout = RefreshLayout(scratch_dir)
    load_lookups(spark, small_folder, layout)
    before = loaded_lookups(spark, layout)["city_map"].count()
    # A made-up newer version of a city.
    newer = spark.createDataFrame([(1, "Renamed", "ZZ", "Nowhere", "2031-01-01T00:00:00.000+00:00")], loaded_lookups(spark, layout)["city_map"].schema)
    newer.write.mode("append").parquet(layout.path("raw_city_map"))
    assert loaded_lookups(spark, layout)["city_map"].count() == before + 1
    _run(spark, small_folder, scratch_dir)
    cities = spark.table("silver_obt").where("pickup_city_id = 1").select("pickup_city", "region").distinct().collect()
    assert [tuple(city) for city in cities] == [("Renamed", "Nowhere")]
