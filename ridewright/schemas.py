"""Column lists and schemas of the ride model.

A ride has 43 nullable columns. In the historical file ``booking_timestamp``
is ISO text; once staged it is a timestamp. The wide table (OBT) appends 15
lookup columns, and the star schema projects subsets of it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S, _L, _D, _T, _B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()

# The 43 ride fields in source order, with their staged types.
RIDE_FIELDS: list[tuple[str, DataType]] = [
    ("ride_id", _S),
    ("confirmation_number", _S),
    ("passenger_id", _S),
    ("driver_id", _S),
    ("vehicle_id", _S),
    ("pickup_location_id", _S),
    ("dropoff_location_id", _S),
    ("vehicle_type_id", _L),
    ("vehicle_make_id", _L),
    ("payment_method_id", _L),
    ("ride_status_id", _L),
    ("pickup_city_id", _L),
    ("dropoff_city_id", _L),
    ("cancellation_reason_id", _L),
    ("passenger_name", _S),
    ("passenger_email", _S),
    ("passenger_phone", _S),
    ("driver_name", _S),
    ("driver_rating", _D),
    ("driver_phone", _S),
    ("driver_license", _S),
    ("vehicle_model", _S),
    ("vehicle_color", _S),
    ("license_plate", _S),
    ("pickup_address", _S),
    ("pickup_latitude", _D),
    ("pickup_longitude", _D),
    ("dropoff_address", _S),
    ("dropoff_latitude", _D),
    ("dropoff_longitude", _D),
    ("distance_miles", _D),
    ("duration_minutes", _L),
    ("booking_timestamp", _T),
    ("pickup_timestamp", _S),
    ("dropoff_timestamp", _S),
    ("base_fare", _D),
    ("distance_fare", _D),
    ("time_fare", _D),
    ("surge_multiplier", _D),
    ("subtotal", _D),
    ("tip_amount", _D),
    ("total_fare", _D),
    ("rating", _D),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]

# Staged ride schema: booking_timestamp is a timestamp.
RIDE_SCHEMA = StructType([StructField(n, t, True) for n, t in RIDE_FIELDS])

# Historical file schema: booking_timestamp is still text.
HISTORY_SCHEMA = StructType(
    [StructField(n, _S if n == "booking_timestamp" else t, True) for n, t in RIDE_FIELDS]
)

# Lookup columns appended to the 43 ride columns in the wide table, in order.
OBT_EXTRA_FIELDS: list[tuple[str, DataType]] = [
    ("vehicle_make", _S),
    ("vehicle_type", _S),
    ("description", _S),
    ("base_rate", _D),
    ("per_mile", _D),
    ("per_minute", _D),
    ("ride_status", _S),
    ("payment_method", _S),
    ("is_card", _B),
    ("requires_auth", _B),
    ("pickup_city", _S),
    ("state", _S),
    ("region", _S),
    ("city_updated_at", _T),
    ("cancellation_reason", _S),
]
OBT_COLUMNS: list[str] = RIDE_COLUMNS + [n for n, _ in OBT_EXTRA_FIELDS]

# Captured broker messages (the Kafka source's envelope).
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", _S, True),
        StructField("partition", IntegerType(), True),
        StructField("offset", _L, True),
        StructField("timestamp", _T, True),
        StructField("timestampType", IntegerType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Lookup tables: name -> (id column, columns in order).
LOOKUPS: dict[str, tuple[str, list[str]]] = {
    "city_map": ("city_id", ["city_id", "city", "state", "region", "updated_at"]),
    "vehicle_type_map": (
        "vehicle_type_id",
        ["vehicle_type_id", "vehicle_type", "description", "base_rate", "per_mile", "per_minute"],
    ),
    "vehicle_make_map": ("vehicle_make_id", ["vehicle_make_id", "vehicle_make"]),
    "payment_method_map": (
        "payment_method_id",
        ["payment_method_id", "payment_method", "is_card", "requires_auth"],
    ),
    "ride_status_map": ("ride_status_id", ["ride_status_id", "ride_status", "is_completed"]),
    "cancel_reason_map": ("cancellation_reason_id", ["cancellation_reason_id", "cancellation_reason"]),
}

# Which ride column each lookup is joined on, in the wide table's join order.
LOOKUP_RIDE_KEYS: dict[str, str] = {
    "vehicle_make_map": "vehicle_make_id",
    "vehicle_type_map": "vehicle_type_id",
    "ride_status_map": "ride_status_id",
    "payment_method_map": "payment_method_id",
    "city_map": "pickup_city_id",
    "cancel_reason_map": "cancellation_reason_id",
}

# Star schema: dimension columns (key first) and the fact.
DIM_PASSENGER = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone"]
DIM_DRIVER = ["driver_id", "driver_name", "driver_rating", "driver_phone", "driver_license"]
DIM_VEHICLE = [
    "vehicle_id",
    "vehicle_make_id",
    "vehicle_type_id",
    "vehicle_model",
    "vehicle_color",
    "license_plate",
    "vehicle_make",
    "vehicle_type",
]
DIM_PAYMENT = ["payment_method_id", "payment_method", "is_card", "requires_auth"]
DIM_BOOKING = [
    "ride_id",
    "confirmation_number",
    "dropoff_location_id",
    "ride_status_id",
    "dropoff_city_id",
    "cancellation_reason_id",
    "dropoff_address",
    "dropoff_latitude",
    "dropoff_longitude",
    "booking_timestamp",
    "dropoff_timestamp",
    "pickup_address",
    "pickup_latitude",
    "pickup_longitude",
    "pickup_location_id",
]
DIM_LOCATION = ["pickup_city_id", "pickup_city", "city_updated_at", "region", "state"]
SCD2_START, SCD2_END = "__START_AT", "__END_AT"

FACT_KEYS = ["ride_id", "pickup_city_id", "payment_method_id", "driver_id", "passenger_id", "vehicle_id"]
FACT_MEASURES = [
    "distance_miles",
    "duration_minutes",
    "base_fare",
    "distance_fare",
    "time_fare",
    "surge_multiplier",
    "total_fare",
    "tip_amount",
    "rating",
    "base_rate",
    "per_mile",
    "per_minute",
]
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

# The wide table's schema: staged ride fields, then lookup fields.
OBT_SCHEMA = StructType([*RIDE_SCHEMA.fields, *[StructField(n, t, True) for n, t in OBT_EXTRA_FIELDS]])

# Stored schemas of the lookup files and the dataset list, so that readers need
# not infer them from file footers.
LOOKUP_SCHEMAS: dict[str, StructType] = {
    "city_map": StructType(
        [StructField("city_id", _L), StructField("city", _S), StructField("state", _S),
         StructField("region", _S), StructField("updated_at", _S)]
    ),
    "vehicle_type_map": StructType(
        [StructField("vehicle_type_id", _L), StructField("vehicle_type", _S), StructField("description", _S),
         StructField("base_rate", _D), StructField("per_mile", _D), StructField("per_minute", _D)]
    ),
    "vehicle_make_map": StructType([StructField("vehicle_make_id", _L), StructField("vehicle_make", _S)]),
    "payment_method_map": StructType(
        [StructField("payment_method_id", _L), StructField("payment_method", _S),
         StructField("is_card", _B), StructField("requires_auth", _B)]
    ),
    "ride_status_map": StructType(
        [StructField("ride_status_id", _L), StructField("ride_status", _S), StructField("is_completed", _B)]
    ),
    "cancel_reason_map": StructType(
        [StructField("cancellation_reason_id", _L), StructField("cancellation_reason", _S)]
    ),
}
MANIFEST_SCHEMA = StructType([StructField("file", _S)])

# Every dataset of a ride folder with its stored schema.
DATASET_SCHEMAS: dict[str, StructType] = {
    "ride_history": HISTORY_SCHEMA,
    "ride_messages": MESSAGE_SCHEMA,
    "dataset_manifest": MANIFEST_SCHEMA,
    **LOOKUP_SCHEMAS,
}
