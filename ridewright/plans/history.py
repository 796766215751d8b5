"""Questions asked of the location history (type-2 city versions).

The history has at most as many rows as the city lookup. Callers that join rides
to it measure the lookup and, while that is small, pass the history marked for
broadcast (``operators.lookups``), so rides aren't shuffled by their few cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewright.schemas import DIM_LOCATION, SCD2_END, SCD2_START

LOCATION_COLUMNS = [*DIM_LOCATION, SCD2_START, SCD2_END]


def versions_of_city(location: DataFrame, city_id: int | None) -> DataFrame:
    """Every version of one pickup city, columns unchanged; none for a null or unknown id."""
    if city_id is None:
        return location.where(F.lit(False))
    return location.where(F.col("pickup_city_id") == F.lit(city_id))


def current_versions(location: DataFrame, city_id: int | None = None) -> DataFrame:
    """The open version (null end) of each city, or of one city when given."""
    current = location.where(F.col(SCD2_END).isNull())
    return current if city_id is None else current.where(F.col("pickup_city_id") == F.lit(city_id))


def versions_newest_first(location: DataFrame, city_id: int | None) -> DataFrame:
    """One city's versions ranked 1.. from the greatest update time, in rank order."""
    rank = F.row_number().over(Window.partitionBy("pickup_city_id").orderBy(F.col("city_updated_at").desc()))
    return (
        versions_of_city(location, city_id)
        .select(*LOCATION_COLUMNS, rank.cast("int").alias("version_rank"))
        .orderBy("version_rank")
    )


def version_history(location: DataFrame, city_id: int | None) -> DataFrame:
    """One city's versions numbered 1.. from the earliest start, oldest first."""
    number = F.row_number().over(Window.partitionBy("pickup_city_id").orderBy(F.col(SCD2_START).asc()))
    return (
        versions_of_city(location, city_id)
        .select(*LOCATION_COLUMNS, number.cast("int").alias("version_number"))
        .orderBy("version_number")
    )


def region_at_booking(rides: DataFrame, location: DataFrame) -> DataFrame:
    """Each ride with a ride id, with the region and update time of its pickup city's
    version valid at booking time (start <= booking < end, open end unbounded).

    An as-of join: an equi-join on the city id, narrowed by the validity interval.
    """
    versions = location.select(
        F.col("pickup_city_id").alias("v_city"),
        F.col(SCD2_START).alias("v_start"),
        F.col(SCD2_END).alias("v_end"),
        F.col("region").alias("v_region"),
        F.col("city_updated_at").alias("v_updated_at"),
    )
    r = rides.where(F.col("ride_id").isNotNull()).select("ride_id", "pickup_city_id", "booking_timestamp")
    valid = (
        (r["pickup_city_id"] == versions["v_city"])
        & (versions["v_start"] <= r["booking_timestamp"])
        & (versions["v_end"].isNull() | (r["booking_timestamp"] < versions["v_end"]))
    )
    return r.join(versions, valid, "left").select(
        "ride_id",
        "pickup_city_id",
        "booking_timestamp",
        F.col("v_region").alias("region"),
        F.col("v_updated_at").alias("city_updated_at"),
    )


def current_region_of_facts(fact: DataFrame, location: DataFrame) -> DataFrame:
    """Each fact row's ride id and base fare with its pickup city's current region."""
    current = current_versions(location).select(
        F.col("pickup_city_id").alias("c_city"), F.col("region").alias("c_region")
    )
    return fact.join(current, fact["pickup_city_id"] == current["c_city"], "left").select(
        "ride_id", "base_fare", F.col("c_region").alias("region")
    )
