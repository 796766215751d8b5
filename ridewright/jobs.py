"""Ride jobs over a folder of datasets: each takes (spark, folder) and returns a DataFrame.

The folder holds ``ride_history``, ``ride_messages``, the six lookups and the
dataset list as Parquet. Jobs that land or load files write under a fresh run
folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.operators.lookups import latest_versions, newest_vehicle_types, small_tables, typed_city_map
from ridewright.plans import checks, history, producer, reports, star
from ridewright.plans.staging import parse_messages, stage_history, stage_rides as staged
from ridewright.plans.wide import enrich_rides, enrich_rides_with, keep_ride_columns_after_type_make
from ridewright.schemas import MESSAGE_SCHEMA
from ridewright.session import run_dir, use_utc
from ridewright.sources import landing
from ridewright.sources.tables import (
    DATASET_MANIFEST,
    LOOKUP_NAMES,
    RIDE_HISTORY,
    RIDE_MESSAGES,
    VEHICLE_TYPE_LOADS,
    dataset_path,
    read_dataset,
    read_lookups,
    schema_of_table,
)
from ridewright.sources.topic import capture_messages, publish_offline, read_captured_topic, with_decoded_value
from ridewright.streaming import flows, refresh
from ridewright.streaming.changes import UpsertTarget
from ridewright.streaming.star_refresh import (
    city_demand,
    dimension_target,
    driver_history,
    fact_target,
    latest_driver_merge,
    location_history,
    merge_stream,
    ride_dedup,
)

DEFAULT_CITY_ID = 1
TOPIC = "ride-bookings"


def upserted(rides: DataFrame, make_target: Callable[[SparkSession, str], UpsertTarget]) -> DataFrame:
    """Upsert a stream of rides into a new target, to the end of its input, and return the target's rows."""
    spark = rides.sparkSession
    folder = run_dir(spark, "upsert")
    target = make_target(spark, f"{folder}/table")
    flows.run_to_end(merge_stream(rides, target, f"{folder}/_checkpoint"))
    if not target.batches():  # nothing came: an empty table
        target.apply(spark.createDataFrame([], rides.schema), 0)
    return target.current()


def appended(stream: DataFrame) -> DataFrame:
    """Append a stream to a new table, to the end of its input, and return the table's rows."""
    return appended_together([stream])[0]


def appended_together(streams: list[DataFrame]) -> list[DataFrame]:
    """``appended`` for several streams that run side by side."""
    folders = [run_dir(stream.sparkSession, "appended") for stream in streams]
    queries = []
    try:
        for stream, folder in zip(streams, folders):
            queries.append(flows.append_stream(stream, f"{folder}/table", f"{folder}/_checkpoint"))
        for query in queries:
            flows.run_to_end(query)
    finally:
        for query in queries:
            query.stop()
    return [stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table") for stream, folder in zip(streams, folders)]


class RideData:
    """Lazy DataFrames of one dataset folder and the tables derived from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.folder, name)

    @cached_property
    def history(self) -> DataFrame:
        return self.table(RIDE_HISTORY)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table(RIDE_MESSAGES)

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return read_lookups(self.spark, self.folder)

    @cached_property
    def stage(self) -> DataFrame:
        return staged(self.history, self.messages)

    @cached_property
    def topic_stream(self) -> DataFrame:
        """The captured topic from its earliest offsets, in bounded batches."""
        topic = run_dir(self.spark, "topic")
        capture_messages(self.messages, topic)
        return read_captured_topic(self.spark, topic)

    @cached_property
    def stage_stream(self) -> DataFrame:
        """The staged rides as a stream of both flows."""
        # Streams take a dataset that is a single file only by a pattern, so its name is given as one.
        history, messages = (dataset_path(self.folder, f"{{{name}}}") for name in (RIDE_HISTORY, RIDE_MESSAGES))
        return flows.staging_stream(self.spark, history, messages)

    @cached_property
    def driver_stream(self) -> DataFrame:
        """What the staged rides say of their drivers, as a stream."""
        return self.stage_stream.select("driver_id", *star.DRIVER_VALUES, star.BOOKING_TIME)

    def upserted_dimension(self, name: str, *needed: str) -> DataFrame:
        """A type-1 dimension kept by upserts from the wide table, restricted to the lookups it reads."""
        columns = star.TYPE1_DIMENSIONS[name]
        # Columns are picked before the batches are formed, so that the scans read no others.
        wide = star.dimension_changes(enrich_rides_with(self.stage_stream, self.lookups, list(needed)), columns)
        return upserted(wide, lambda spark, path: dimension_target(spark, path, columns))

    def obt(self, versions: str = "latest") -> DataFrame:
        return enrich_rides(self.stage, self.lookups, versions)

    def obt_with(self, *needed: str) -> DataFrame:
        """The wide table restricted to the lookups a one-row-per-key consumer reads."""
        return enrich_rides_with(self.stage, self.lookups, list(needed))

    @cached_property
    def fact(self) -> DataFrame:
        return star.build_fact(self.obt_with("vehicle_type_map"))

    @cached_property
    def location(self) -> DataFrame:
        return star.build_dim_location(self.stage, self.lookups["city_map"])

    @cached_property
    def location_to_join(self) -> DataFrame:
        """The location history, broadcast when the city lookup, which bounds its rows, is small."""
        small = small_tables({"city_map": self.lookups["city_map"]})
        return F.broadcast(self.location) if small else self.location


# Loading and landing


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset list, one row per entry."""
    return landing.read_manifest(use_utc(spark), dataset_path(folder, DATASET_MANIFEST))


def land_listed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Land each listed dataset as JSON Lines; report landed names and missing ones.

    The report is returned rather than raised on, so the caller sees it; the
    landing run itself (``sources.landing.land_datasets``) fails by default.
    """
    data = RideData(spark, folder)
    manifest = landing.read_manifest(data.spark, dataset_path(folder, DATASET_MANIFEST))
    report = landing.land_datasets(data.spark, manifest, folder, run_dir(data.spark, "landing"), fail_on_missing=False)
    return report.to_frame(data.spark)


def load_lookup_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Append each lookup snapshot to its raw table (created on first load) and report counts."""
    data = RideData(spark, folder)
    target = run_dir(data.spark, "raw-lookups")
    rows = []
    for name in LOOKUP_NAMES:
        loaded, total = landing.append_snapshot(data.lookups[name], f"{target}/{name}")
        rows.append((name, loaded, total))
    return data.spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_total bigint")


def load_city_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The city lookup with ``updated_at`` as a timestamp; rows and text unchanged."""
    return typed_city_map(RideData(spark, folder).lookups["city_map"])


def load_ride_history_once(spark: SparkSession, folder: str) -> DataFrame:
    """Load historical rides into a fresh raw table once, and return the table's rows."""
    data = RideData(spark, folder)
    target = f"{run_dir(data.spark, 'raw-history')}/ride_history"
    landing.load_once(data.history, target)
    return data.spark.read.parquet(target)


def ingest_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic appended to the raw message table, with each value decoded to text."""
    return appended(with_decoded_value(RideData(spark, folder).topic_stream))


def history_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The historical table's columns: position, name and SQL type."""
    data = RideData(spark, folder)
    as_stored = data.spark.read.parquet(dataset_path(folder, RIDE_HISTORY))  # the file's own schema
    return data.spark.createDataFrame(
        schema_of_table(as_stored), "position int, column_name string, data_type string"
    )


def stamp_query_time(spark: SparkSession, folder: str) -> DataFrame:
    """The city lookup with the query's start time on every row."""
    return RideData(spark, folder).lookups["city_map"].withColumn("run_ts", F.current_timestamp())


def latest_city_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The city lookup reduced to each city's newest version(s)."""
    return latest_versions(typed_city_map(RideData(spark, folder).lookups["city_map"]), "city_id", "updated_at")


# Staging and the wide table


def parse_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed to 43 ride columns beside its topic position, with parse_ok."""
    msgs = RideData(spark, folder).messages
    return parse_messages(msgs, keep=["topic", "partition", "offset", "timestamp"], object_flag="parse_ok")


def stage_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Historical rides and parsed messages appended to one staging table."""
    return appended(RideData(spark, folder).stage_stream)


def preview_rides(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` staged rides."""
    return RideData(spark, folder).stage.limit(n)


def enrich_rides_obt(spark: SparkSession, folder: str) -> DataFrame:
    """The staged rides appended to the 58-column wide table, over each lookup's latest version."""
    data = RideData(spark, folder)
    return appended(flows.widened(data.stage_stream, data.lookups))


def rebuild_staging_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the historical rides to the captured topic, then stage all rides from the topic alone."""
    data = RideData(spark, folder)
    topic = run_dir(data.spark, "topic")
    capture_messages(data.messages, topic)
    publish_offline(stage_history(data.history), topic, TOPIC)
    return appended(parse_messages(read_captured_topic(data.spark, topic)))


def enrich_from_loaded_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table over lookups loaded into raw tables, with each vehicle type's row of the newest load.

    A later load reaches the rides of the next run.
    """
    data = RideData(spark, folder)
    raw = run_dir(data.spark, "raw-lookups")
    names = [VEHICLE_TYPE_LOADS, *(name for name in LOOKUP_NAMES if name != "vehicle_type_map")]
    for name in names:
        data.table(name).write.mode("append").parquet(dataset_path(raw, name))
    return enrich_rides(data.stage, newest_loaded(RideData(data.spark, raw), names), "latest")


def newest_loaded(raw: RideData, names: list[str]) -> dict[str, DataFrame]:
    """The raw lookup tables, the loads of vehicle types reduced to one row per type."""
    lookups = {name: raw.table(name) for name in names}
    return lookups | {"vehicle_type_map": newest_vehicle_types(lookups.pop(VEHICLE_TYPE_LOADS))}


def obt_all_lookup_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table as plain joins over every loaded lookup row give it."""
    return RideData(spark, folder).obt("all")


def denormalize_rides_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table filtered by spec predicates: long rides paid by card."""
    data = RideData(spark, folder)
    predicates = {"rides": "rides.distance_miles >= 10", "payment": "payment.is_card = true"}
    return enrich_rides(data.stage, data.lookups, "latest", predicates)


def rides_type_make_left_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Ride columns after left joins to every vehicle type and make row."""
    data = RideData(spark, folder)
    return keep_ride_columns_after_type_make(data.stage, data.lookups)


def obt_fanout_by_ride(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride id: staged rows and the wide-table rows plain joins over every lookup row make of them."""
    data = RideData(spark, folder)
    return checks.ride_fanout(data.stage, data.lookups)


def encode_ride_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table's lookup labels mapped back to their ids; an unknown label fails the job."""
    data = RideData(spark, folder)
    return producer.encode_labels(data.obt(), data.lookups)


# Star schema


def build_dim_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger dimension: one row per passenger, the first seen values win."""
    return RideData(spark, folder).upserted_dimension("dim_passenger")


def build_dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Driver dimension: one row per driver, the first seen values win."""
    return RideData(spark, folder).upserted_dimension("dim_driver")


def build_dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension with make and type labels: one row per vehicle, the first seen values win."""
    return RideData(spark, folder).upserted_dimension("dim_vehicle", "vehicle_make_map", "vehicle_type_map")


def build_dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payment dimension: one row per payment method id with its label and card flags."""
    return RideData(spark, folder).upserted_dimension("dim_payment", "payment_method_map")


def build_dim_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Booking dimension: one row per ride with confirmation, status, places and times."""
    return RideData(spark, folder).upserted_dimension("dim_booking")


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location history: type-2 versions of each pickup city rides start in, with validity bounds."""
    data = RideData(spark, folder)
    return upserted(data.stage_stream.select("pickup_city_id"), lambda spark, path: location_history(spark, path, lambda: data.lookups["city_map"]))


def build_fact_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride fact: one row per ride and entity-id combination with distance, duration, fare and rates."""
    data = RideData(spark, folder)
    return upserted(star.fact_changes(enrich_rides_with(data.stage_stream, data.lookups, ["vehicle_type_map"])), fact_target)


def driver_latest_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's latest attributes by booking time (latest-wins type-1 upsert)."""
    return upserted(RideData(spark, folder).driver_stream, latest_driver_merge)


def driver_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each driver's name, rating, phone and licence, with validity bounds."""
    return upserted(RideData(spark, folder).driver_stream, driver_history)


def vehicle_type_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rate versions of each vehicle type in the order of lookup loads: which of two rows is newer."""
    return star.vehicle_type_rates(RideData(spark, folder).table(VEHICLE_TYPE_LOADS))


def city_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """City change feed: one row per pickup city and update stamp that rides have seen."""
    data = RideData(spark, folder)
    return star.city_change_feed(data.stage, data.lookups["city_map"])


def dedup_ride_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged ride once: its first version by booking time."""
    return upserted(RideData(spark, folder).stage_stream, ride_dedup)


def hourly_city_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, cancellations and mean surge per pickup city and hour, kept from the ride stream."""
    return upserted(RideData(spark, folder).stage_stream, city_demand)


def distinct_ride_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve fact measures of each ride id's first wide-table row, without the id."""
    return star.first_ride_measures(RideData(spark, folder).obt_with("vehicle_type_map"))


def distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pickup city of the rides: its newest city version."""
    data = RideData(spark, folder)
    return star.newest_pickup_locations(data.stage, data.lookups["city_map"])


# Location history


def city_versions_by_id(spark: SparkSession, folder: str, city_id: int | None = DEFAULT_CITY_ID) -> DataFrame:
    """Every location-history version of one pickup city (1 by default)."""
    return history.versions_of_city(RideData(spark, folder).location, city_id)


def current_city_version(spark: SparkSession, folder: str, city_id: int | None = None) -> DataFrame:
    """The open location-history version of each pickup city, or of one city."""
    return history.current_versions(RideData(spark, folder).location, city_id)


def city_versions_newest_first(spark: SparkSession, folder: str, city_id: int | None = DEFAULT_CITY_ID) -> DataFrame:
    """One city's versions with validity bounds, ranked from the newest."""
    return history.versions_newest_first(RideData(spark, folder).location, city_id)


def city_version_history(spark: SparkSession, folder: str, city_id: int | None = DEFAULT_CITY_ID) -> DataFrame:
    """One city's full version history, numbered from the oldest."""
    return history.version_history(RideData(spark, folder).location, city_id)


def ride_time_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged ride with the region of its pickup city version valid at booking time."""
    data = RideData(spark, folder)
    return history.region_at_booking(data.stage, data.location_to_join)


def fact_current_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact ride's base fare with the current region of its pickup city."""
    data = RideData(spark, folder)
    return history.current_region_of_facts(data.fact, data.location_to_join)


# Reports


def revenue_by_pickup_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, fare and tip totals per current pickup region and booking month."""
    data = RideData(spark, folder)
    return reports.revenue_by_region_month(data.fact, star.first_booking_times(data.stage), data.location_to_join)


def top_drivers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the highest fare totals, ranked."""
    data = RideData(spark, folder)
    def dimension_of(ids: DataFrame) -> DataFrame:
        # A driver's row depends only on that driver's rides: rank just the top ids' rides.
        rides = data.stage.join(ids, F.col("driver_id") == F.col("d_id"), "left_semi")
        return star.build_dim_driver(rides)

    return reports.top_drivers(data.fact, dimension_of, k)


def distinct_passengers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rides and estimated distinct passengers per pickup city and booking month."""
    return reports.distinct_passengers_estimate(RideData(spark, folder).stage)


def passenger_ride_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger: fact rows, distinct drivers and fare total."""
    return reports.passenger_totals(RideData(spark, folder).fact)


# Checks


def conflicting_lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids carrying more than one distinct row after repeated loads."""
    return checks.lookup_conflicts(RideData(spark, folder).lookups)


def status_reason_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rides whose status and cancellation reason contradict each other."""
    return checks.status_reason_conflicts(RideData(spark, folder).stage)


def fare_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored historical fares that differ from their recomputation with the fixed rates."""
    return checks.fare_mismatches(RideData(spark, folder).history)


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered again after their first delivery, with that first position."""
    return checks.redeliveries(RideData(spark, folder).messages)


def rides_in_both_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Rides arriving through both the historical file and the topic, with counts in each."""
    data = RideData(spark, folder)
    return checks.rides_in_both(data.history, data.messages)


def driver_overlapping_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rides that one driver is recorded as driving at the same time."""
    return checks.overlapping_rides(star.first_staged_rides(RideData(spark, folder).stage))


def unmatched_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup, ride id values no lookup row carries, with how many staged rides hold them."""
    data = RideData(spark, folder)
    return checks.unmatched_lookup_ids(data.stage, data.lookups)


def late_ride_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose ride arrived more than the watermark delay after booking, with the lag."""
    return checks.late_arrivals(RideData(spark, folder).messages)


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason; the others go to a table of their own."""
    topic = RideData(spark, folder).topic_stream
    _, quarantined = appended_together([checks.sound_payloads(topic), checks.quarantined_payloads(topic)])
    return quarantined


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, mistyped and unknown fields of the messages against the historical table's columns."""
    data = RideData(spark, folder)
    as_stored = data.spark.read.parquet(dataset_path(folder, RIDE_HISTORY)).schema
    return checks.schema_drift(data.messages, as_stored)


# Producer rules


def price_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Each historical ride's fares recomputed with the fixed rates."""
    return producer.price(RideData(spark, folder).history)


def round_ride_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Money, distance, surge and rating to two places, coordinates to six, as the producer rounds."""
    return producer.rounded_measures(RideData(spark, folder).history)


def ride_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and derived dropoff times, booking lead, and whether the stored dropoff agrees."""
    return producer.timeline(RideData(spark, folder).history)


def format_iso_times(spark: SparkSession, folder: str) -> DataFrame:
    """Staged booking times as the producer's ISO text."""
    return producer.booking_text(RideData(spark, folder).stage)


def flatten_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and dropoff addresses on one line."""
    return producer.one_line_addresses(RideData(spark, folder).history)


def capitalize_vehicle_models(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle models with the first letter upper case and the rest lower case."""
    return producer.capitalized_models(RideData(spark, folder).history)


def parse_history_booking_times(spark: SparkSession, folder: str) -> DataFrame:
    """Historical booking text beside the timestamp it names, null when it names none."""
    return producer.booking_times(RideData(spark, folder).history)


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental refresh end to end into a fresh folder; returns the fact table it stored."""
    data = RideData(spark, folder)
    return refresh.refresh_star_schema(data.spark, folder, run_dir(data.spark, "refresh")).tables()["fact"]


def refresh_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental refresh into a fresh folder and count the rows of each of its tables."""
    data = RideData(spark, folder)
    return refresh.table_sizes(data.spark, refresh.refresh_star_schema(data.spark, folder, run_dir(data.spark, "refresh")))


def publish_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every staged ride to a new topic and return the messages it then holds."""
    data = RideData(spark, folder)
    topic = run_dir(data.spark, "topic")
    publish_offline(data.stage, topic, TOPIC)
    return data.spark.read.schema(MESSAGE_SCHEMA).parquet(topic).select("key", "value")
