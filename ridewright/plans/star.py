"""Star schema built from the wide ride table: five type-1 dimensions, the
type-2 location history and the ride fact.

Each builder states the final table over all rides seen so far. The streaming
refresh applies the same definitions batch by batch through the CDC merges,
which is why every "first row" here is chosen by a total order: any batching
or replay of the input must arrive at the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewright.operators.cdc import apply_scd2, changed_versions
from ridewright.operators.dedup import ascending_nulls_last, first_by_time, first_per_key
from ridewright.operators.lookups import typed_city_map
from ridewright.schemas import (
    DIM_BOOKING,
    DIM_DRIVER,
    DIM_LOCATION,
    DIM_PASSENGER,
    DIM_PAYMENT,
    DIM_VEHICLE,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_MEASURES,
    RIDE_COLUMNS,
    SCD2_END,
    SCD2_START,
)

BOOKING_TIME = "booking_timestamp"
DRIVER_VALUES = DIM_DRIVER[1:]

# Type-1 dimensions: name -> columns, key first.
TYPE1_DIMENSIONS: dict[str, list[str]] = {
    "dim_passenger": DIM_PASSENGER,
    "dim_driver": DIM_DRIVER,
    "dim_vehicle": DIM_VEHICLE,
    "dim_payment": DIM_PAYMENT,
    "dim_booking": DIM_BOOKING,
}


def first_seen_order(columns: list[str]):
    """Sort keys of "first seen wins": earliest booking (nulls last), then the
    dimension's other columns ascending, nulls last.
    """
    ties = [c for c in columns[1:] if c != BOOKING_TIME]
    return ascending_nulls_last([BOOKING_TIME, *ties])


def dimension_changes(obt: DataFrame, columns: list[str]) -> DataFrame:
    """A dimension's columns plus the booking time that orders them; rows with a null key set aside."""
    extra = [] if BOOKING_TIME in columns else [BOOKING_TIME]
    return obt.where(F.col(columns[0]).isNotNull()).select(*columns, *extra)


def first_seen_dimension(obt: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null key: the values of its first wide-table row."""
    rows = dimension_changes(obt, columns)
    return first_per_key(rows, [columns[0]], first_seen_order(columns)).select(*columns)


def build_dim_passenger(obt: DataFrame) -> DataFrame:
    return first_seen_dimension(obt, DIM_PASSENGER)


def build_dim_driver(obt: DataFrame) -> DataFrame:
    return first_seen_dimension(obt, DIM_DRIVER)


def build_dim_vehicle(obt: DataFrame) -> DataFrame:
    return first_seen_dimension(obt, DIM_VEHICLE)


def build_dim_payment(obt: DataFrame) -> DataFrame:
    return first_seen_dimension(obt, DIM_PAYMENT)


def build_dim_booking(obt: DataFrame) -> DataFrame:
    return first_seen_dimension(obt, DIM_BOOKING)


def first_booking_times(rides: DataFrame) -> DataFrame:
    """(ride_id, booking_timestamp) of each ride's booking-dimension row, without building it.

    The dimension keeps the row with the earliest booking time, nulls last, so
    its booking time is the minimum over the ride's rows (null only when all are
    null): a partial hash aggregate instead of a sort of every column.
    """
    return rides.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.min(BOOKING_TIME).alias(BOOKING_TIME))


def fact_order():
    """Sort keys of the fact: earliest booking (nulls last), then the twelve measures."""
    return ascending_nulls_last([BOOKING_TIME, *FACT_MEASURES])


def fact_changes(obt: DataFrame) -> DataFrame:
    """Fact columns plus the booking time that orders them; rows with all six keys null set aside."""
    any_key = F.lit(False)
    for k in FACT_KEYS:
        any_key = any_key | F.col(k).isNotNull()
    return obt.where(any_key).select(*FACT_COLUMNS, BOOKING_TIME)


def build_fact(obt: DataFrame) -> DataFrame:
    """One row per distinct six-key combination (nulls equal), measures from its first row.

    No deduplication by ride comes first, so a ride resent with another driver
    is a second fact row.
    """
    return first_per_key(fact_changes(obt), FACT_KEYS, fact_order()).select(*FACT_COLUMNS)


def pickup_city_rows(rides: DataFrame, city_map: DataFrame) -> DataFrame:
    """Each distinct pickup city id of the rides with every city lookup row of that id.

    Equivalent to projecting the five location columns from the rides joined to
    all city rows, but the rides are first reduced to their distinct city ids
    (a partial aggregate), so the join touches ids, not rides. Ids without a
    lookup row, and a null id, keep one row with null labels.
    """
    ids = rides.select("pickup_city_id").distinct()
    cities = typed_city_map(city_map).select(
        F.col("city_id").alias("pickup_city_id"),
        F.col("city").alias("pickup_city"),
        F.col("updated_at").alias("city_updated_at"),
        "region",
        "state",
    )
    return ids.join(cities, "pickup_city_id", "left").select(*DIM_LOCATION)


def city_change_feed(rides: DataFrame, city_map: DataFrame) -> DataFrame:
    """One row per distinct (pickup city id, update time) that rides have seen, nulls as values;
    a pair with several label sets keeps the smallest (ascending, nulls last).
    """
    rows = pickup_city_rows(rides, city_map)
    return first_per_key(rows, ["pickup_city_id", "city_updated_at"], ascending_nulls_last(["pickup_city", "region", "state"]))


def location_versions(rows: DataFrame) -> DataFrame:
    """``pickup_city_rows`` as versions with half-open validity bounds."""
    history = apply_scd2(None, rows, ["pickup_city_id"], "city_updated_at", ["pickup_city", "region", "state"])
    return history.select(*DIM_LOCATION, SCD2_START, SCD2_END)


def build_dim_location(rides: DataFrame, city_map: DataFrame) -> DataFrame:
    """Type-2 history of each pickup city that rides start in."""
    return location_versions(pickup_city_rows(rides, city_map))


def newest_pickup_locations(rides: DataFrame, city_map: DataFrame) -> DataFrame:
    """One row per distinct pickup city id (null as one value): its newest version,
    remaining ties to the labels ascending, nulls last.
    """
    rows = pickup_city_rows(rides, city_map)
    order = [F.col("city_updated_at").desc_nulls_last(), *ascending_nulls_last(["pickup_city", "region", "state"])]
    return first_per_key(rows, ["pickup_city_id"], order)


def first_ride_measures(obt: DataFrame) -> DataFrame:
    """One row per ride id (nulls as one group), keeping the first row's twelve measures, without the id."""
    rows = obt.select("ride_id", BOOKING_TIME, *FACT_MEASURES)
    return first_per_key(rows, ["ride_id"], fact_order()).select(*FACT_MEASURES)


def first_staged_rides(stage: DataFrame) -> DataFrame:
    """One staged row per ride id (nulls as one value): earliest booking, then the other columns."""
    others = [c for c in RIDE_COLUMNS if c not in ("ride_id", BOOKING_TIME)]
    return first_by_time(stage, ["ride_id"], BOOKING_TIME, others).select(*RIDE_COLUMNS)


def driver_changes(rides: DataFrame) -> DataFrame:
    """Each ride's driver with the values it carries, in the order of booking (``sequence``)."""
    known = F.col("driver_id").isNotNull() & F.col(BOOKING_TIME).isNotNull()
    return rides.where(known).select("driver_id", *DRIVER_VALUES, F.col(BOOKING_TIME).alias("sequence"))


def latest_driver_attributes(stage: DataFrame) -> DataFrame:
    """Latest-wins type-1 driver rows sequenced by booking time (returned as ``sequence``)."""
    order = [F.col("sequence").desc(), *ascending_nulls_last(DRIVER_VALUES)]
    return first_per_key(driver_changes(stage), ["driver_id"], order)


def vehicle_type_rates(loads: DataFrame) -> DataFrame:
    """Rate versions of each vehicle type over its lookup loads (``loaded_at``), numbered from 1.

    A version opens at a type's first load and whenever a rate differs from the load before.
    """
    rates = ["base_rate", "per_mile", "per_minute"]
    rows = loads.where(F.col("vehicle_type_id").isNotNull()).select("vehicle_type_id", "vehicle_type", *rates, "loaded_at")
    rows = first_per_key(rows, ["vehicle_type_id", "loaded_at"], ascending_nulls_last([*rates, "vehicle_type"]))
    versions = changed_versions(rows, ["vehicle_type_id"], "loaded_at", rates)
    number = F.row_number().over(Window.partitionBy("vehicle_type_id").orderBy(SCD2_START))
    return versions.select("vehicle_type_id", number.alias("version"), "vehicle_type", *rates, SCD2_START, SCD2_END)
