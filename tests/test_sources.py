"""Topic options and captured-topic reading."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridewright.schemas import MESSAGE_SCHEMA
from ridewright.sources.topic import read_captured_topic, topic_options, with_decoded_value
from ridewright.sources.tables import read_dataset
from ridewright.streaming.flows import ingest_messages, run_to_end

from rows import difference


def test_topic_options_replay_from_earliest_in_bounded_batches(spark):
    options = topic_options(spark, "broker:9093", "ride-bookings")
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "10000"
    assert options["failOnDataLoss"] == "true"
    assert "kafka.sasl.jaas.config" not in options


def test_topic_login_comes_from_the_session_settings(spark):
    # A made-up login for the test, placed where a deployment would put the real one.
    spark.conf.set("spark.ridewright.topic.jaas", "example-login")
    try:
        options = topic_options(spark, "broker:9093", "ride-bookings", min_partitions=8)
    finally:
        spark.conf.unset("spark.ridewright.topic.jaas")
    assert options["kafka.sasl.jaas.config"] == "example-login"
    assert options["kafka.security.protocol"] == "SASL_SSL" and options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["minPartitions"] == "8"


def test_ingest_keeps_every_message_once_across_restarts(spark, small_folder, scratch_dir):
    messages = read_dataset(spark, small_folder, "ride_messages")
    messages.repartition(3).write.parquet(f"{scratch_dir}/topic")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        stream = read_captured_topic(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
        run_to_end(ingest_messages(stream, f"{scratch_dir}/raw", f"{scratch_dir}/_cp"))
    raw = spark.read.parquet(f"{scratch_dir}/raw")
    assert difference(raw.collect(), with_decoded_value(messages).collect()) == ""


def test_landing_keeps_microseconds_and_takes_names_literally(spark, scratch_dir):
    from ridewright.sources.landing import land_datasets

    rows = spark.sql("SELECT timestamp'2026-05-08 03:17:54.688921' AS at, 1L AS id")
    rows.write.parquet(f"{scratch_dir}/in/city_map.parquet")
    manifest = spark.createDataFrame([("city_map",), ("city_*",)], "file string")
    report = land_datasets(spark, manifest, f"{scratch_dir}/in", f"{scratch_dir}/out", fail_on_missing=False)
    assert sorted(report.rows) == [("city_*", False, None), ("city_map", True, 1)]
    landed = spark.read.schema("at timestamp, id long").json(f"{scratch_dir}/out/city_map")
    assert landed.collect() == rows.collect()


def _topic_rows(spark, folder):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).orderBy("partition", "offset").collect()


def test_offline_publishing_continues_each_partition_without_gaps(spark, small_folder, scratch_dir):
    from ridewright.plans.staging import stage_history
    from ridewright.sources.topic import capture_messages, publish_offline

    topic, rides = f"{scratch_dir}/topic", stage_history(read_dataset(spark, small_folder, "ride_history")).repartition(5)
    captured = read_dataset(spark, small_folder, "ride_messages").withColumn("partition", F.col("offset").cast("int") % 2)
    numbers = F.row_number().over(Window.partitionBy("partition").orderBy("offset")) - 1
    captured = captured.withColumn("offset", numbers.cast("long"))
    capture_messages(captured, topic)
    for times in (1, 2):
        publish_offline(rides, topic, "ride-bookings")
        rows = _topic_rows(spark, topic)
        assert len(rows) == captured.count() + times * rides.count()
        for partition in (0, 1):
            offsets = [row.offset for row in rows if row.partition == partition]
            assert offsets == list(range(len(offsets)))
    publish_offline(rides, f"{scratch_dir}/new", "ride-bookings")
    assert [row.offset for row in _topic_rows(spark, f"{scratch_dir}/new")] == list(range(rides.count()))


def test_a_full_batch_is_spread_over_files(spark, scratch_dir):
    """One task reads a file, so a batch in a single one would keep a single core busy."""
    from ridewright.sources.topic import MAX_OFFSETS_PER_TRIGGER, capture_messages, read_captured_topic
    from ridewright.streaming.flows import run_to_end
    from ridewright.streaming.star_refresh import merge_stream

    messages = spark.range(0, MAX_OFFSETS_PER_TRIGGER, 1, 1).selectExpr(
        "CAST(null AS binary) AS key", "CAST('{}' AS binary) AS value", "'t' AS topic", "0 AS partition", "id AS offset",
        "timestamp '2026-01-01' AS timestamp", "1 AS timestampType",
    )
    capture_messages(messages, f"{scratch_dir}/topic")
    stored = spark.read.parquet(f"{scratch_dir}/topic").selectExpr("input_file_name() AS file")
    assert stored.distinct().count() > 1
    sizes = []
    run_to_end(merge_stream(read_captured_topic(spark, f"{scratch_dir}/topic"), lambda batch, _: sizes.append(batch.count()), f"{scratch_dir}/cp"))
    assert [size for size in sizes if size] == [MAX_OFFSETS_PER_TRIGGER]


def test_topic_is_read_in_bounded_batches(spark, scratch_dir):
    from ridewright.sources.topic import MAX_OFFSETS_PER_TRIGGER, capture_messages, read_captured_topic
    from ridewright.streaming.flows import run_to_end
    from ridewright.streaming.star_refresh import merge_stream

    n = 2 * MAX_OFFSETS_PER_TRIGGER + 500
    messages = spark.range(0, n, 1, 1).selectExpr(
        "CAST(null AS binary) AS key", "CAST('{}' AS binary) AS value", "'t' AS topic", "0 AS partition", "id AS offset",
        "timestamp '2026-01-01' AS timestamp", "1 AS timestampType",
    )
    capture_messages(messages, f"{scratch_dir}/topic")
    sizes = []
    run_to_end(merge_stream(read_captured_topic(spark, f"{scratch_dir}/topic"), lambda batch, _: sizes.append(batch.count()), f"{scratch_dir}/cp"))
    assert sum(sizes) == n and len(sizes) > 2 and max(sizes) <= MAX_OFFSETS_PER_TRIGGER
