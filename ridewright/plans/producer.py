"""The producer's data rules as column transforms over rides.

Rides are generated and published by a booking service; these transforms state
its rules (fares, rounding, times, text clean-up, label encoding) so they can be
applied to, or checked against, whole tables in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.functions.numbers import fare_columns, round_half_even
from ridewright.functions.text import capitalize_first, one_line
from ridewright.functions.timestamps import format_iso, parse_ride_time
from ridewright.operators.lookups import broadcast_if_small, distinct_rows, latest_versions, typed_city_map

MONEY_COLUMNS = [
    "distance_miles",
    "surge_multiplier",
    "driver_rating",
    "base_fare",
    "distance_fare",
    "time_fare",
    "subtotal",
    "tip_amount",
    "total_fare",
]
COORDINATE_COLUMNS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]

# Wide-table label -> (lookup, lookup label column, id column) for label encoding.
LABEL_SOURCES = {
    "vehicle_make": ("vehicle_make_map", "vehicle_make", "vehicle_make_id"),
    "vehicle_type": ("vehicle_type_map", "vehicle_type", "vehicle_type_id"),
    "payment_method": ("payment_method_map", "payment_method", "payment_method_id"),
    "ride_status": ("ride_status_map", "ride_status", "ride_status_id"),
    "pickup_city": ("city_map", "city", "pickup_city_id"),
    "cancellation_reason": ("cancel_reason_map", "cancellation_reason", "cancellation_reason_id"),
}


def price(rides: DataFrame, base=None, per_mile=None, per_minute=None) -> DataFrame:
    """ride_id with distance fare, time fare, subtotal and total from the fixed (or given) rates."""
    rates = {k: v for k, v in {"base": base, "per_mile": per_mile, "per_minute": per_minute}.items() if v is not None}
    fares = fare_columns(**rates)
    return rides.select("ride_id", *[fares[c].alias(c) for c in ("distance_fare", "time_fare", "subtotal", "total_fare")])


def rounded_measures(rides: DataFrame) -> DataFrame:
    """Money, distance, surge and rating to two places, coordinates to six."""
    return rides.select(
        "ride_id",
        *[round_half_even(c, 2).alias(c) for c in MONEY_COLUMNS],
        *[round_half_even(c, 6).alias(c) for c in COORDINATE_COLUMNS],
    )


def _floor_div(numerator, denominator: int):
    """Integer division rounding toward negative infinity."""
    return ((numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)).cast("long")


def timeline(rides: DataFrame) -> DataFrame:
    """Pickup time, derived dropoff time, booking lead in whole minutes, and whether the
    stored dropoff text agrees with pickup plus duration.
    """
    pickup = parse_ride_time("pickup_timestamp")
    dropoff = F.timestamp_add("MINUTE", F.col("duration_minutes"), pickup)
    booking = parse_ride_time("booking_timestamp")
    lead = _floor_div(F.unix_micros(pickup) - F.unix_micros(booking), 60_000_000)
    return rides.select(
        "ride_id",
        pickup.alias("pickup_time"),
        dropoff.alias("dropoff_time"),
        lead.alias("lead_minutes"),
        (dropoff == parse_ride_time("dropoff_timestamp")).alias("dropoff_matches"),
    )


def booking_text(stage: DataFrame) -> DataFrame:
    """Staged booking times as producer ISO text."""
    return stage.select("ride_id", "booking_timestamp", format_iso("booking_timestamp").alias("booking_text"))


def one_line_addresses(rides: DataFrame) -> DataFrame:
    return rides.select("ride_id", one_line("pickup_address").alias("pickup_address"), one_line("dropoff_address").alias("dropoff_address"))


def capitalized_models(rides: DataFrame) -> DataFrame:
    return rides.select("ride_id", "vehicle_model", capitalize_first("vehicle_model").alias("model_capitalized"))


def booking_times(history: DataFrame, strict: bool = False) -> DataFrame:
    """Historical booking text beside the timestamp it names (null, or failure when strict)."""
    return history.select(
        "ride_id",
        F.col("booking_timestamp").alias("booking_text"),
        parse_ride_time("booking_timestamp", strict=strict).alias("booking_timestamp"),
    )


def label_maps(lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Label -> id per wide-table label, from the reduced lookups (labels compared exactly,
    a null label being a value). A label carried by several ids maps to the smallest.
    """
    reduced = {name: distinct_rows(df) for name, df in lookups.items()}
    reduced["city_map"] = latest_versions(typed_city_map(reduced["city_map"]), "city_id", "updated_at")
    maps = {}
    for label, (name, label_col, id_col) in LABEL_SOURCES.items():
        source_id = "city_id" if name == "city_map" else id_col
        maps[label] = reduced[name].groupBy(F.col(label_col).alias(f"{label}__label")).agg(
            F.min(source_id).alias(f"{label}__id")
        )
    return broadcast_if_small(maps)


def encode_labels(obt: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """ride_id and the six ids found from the wide table's labels; an unknown non-null label fails the job."""
    maps = label_maps(lookups)
    rows = obt.select("ride_id", *LABEL_SOURCES)
    outputs = []
    for label, (_, _, id_col) in LABEL_SOURCES.items():
        rows = rows.join(maps[label], F.col(label).eqNullSafe(F.col(f"{label}__label")), "left")
        found = F.col(f"{label}__id")
        unknown = F.col(label).isNotNull() & found.isNull()
        message = F.concat(F.lit(f"unknown {label} label: "), F.col(label))
        outputs.append(F.when(unknown, F.raise_error(message).cast("long")).otherwise(found).alias(id_col))
    return rows.select("ride_id", *outputs)
