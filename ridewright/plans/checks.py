"""Data-quality checks over raw messages, historical rides, staged rides and lookups.

Each check lists the offending rows (or counts) instead of silently fixing
them, so that the loading jobs can stay append-only and permissive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewright.functions.numbers import fare_columns
from ridewright.functions.payload import decode_value, payload_problem
from ridewright.functions.timestamps import parse_ride_time
from ridewright.operators.lookups import broadcast_if_small
from ridewright.plans.staging import parse_messages
from ridewright.schemas import LOOKUP_RIDE_KEYS, LOOKUPS

# Watermark delay on booking time: later arrivals count as late.
LATE_AFTER = "INTERVAL 3 MINUTES"

CANCELLED, COMPLETED = 2, 1
# Microseconds in two hours, as long as most rides take at most.
SHORTEST_SLOT = 7_200_000_000
NO_REASON = 4


def lookup_conflicts(lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup ids holding more than one distinct row (all columns, nulls equal, text exact)."""
    parts = []
    for name, df in lookups.items():
        id_col = LOOKUPS[name][0]
        parts.append(
            df.groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(
                F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
                F.count(F.lit(1)).alias("total_rows"),
            )
            .where(F.col("distinct_rows") > 1)
            .select(F.lit(name).alias("lookup_name"), "id", "distinct_rows", "total_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def status_reason_conflicts(stage: DataFrame) -> DataFrame:
    """Cancelled rides without a reason, and completed rides with a cancellation reason."""
    status, reason = F.col("ride_status_id"), F.col("cancellation_reason_id")
    contradictory = ((status == CANCELLED) & (reason == NO_REASON)) | (
        (status == COMPLETED) & reason.isin(1, 2, 3)
    )
    return stage.where(contradictory).select("ride_id", "ride_status_id", "cancellation_reason_id", "total_fare")


def fare_mismatches(history: DataFrame) -> DataFrame:
    """(ride, fare column, stored, expected) for every stored fare that differs from its
    recomputation with the fixed rates. A null expected value is not checked.
    """
    expected = fare_columns()
    checks = [
        F.struct(F.lit(name).alias("fare_column"), F.col(name).alias("stored"), expected[name].alias("expected"))
        for name in ("distance_fare", "time_fare", "subtotal", "total_fare")
    ]
    rows = history.select("ride_id", F.explode(F.array(*checks)).alias("c")).select("ride_id", "c.*")
    differs = F.col("expected").isNotNull() & (F.col("stored").isNull() | (F.col("stored") != F.col("expected")))
    return rows.where(differs)


def redeliveries(messages: DataFrame) -> DataFrame:
    """Every delivery of a ride message after its first (same value bytes).

    Only values that parse to one JSON object with a ride id count. The first
    delivery of each value is found by a partial aggregation, so a value sent
    very many times does not pile up in one task; joining back lets adaptive
    execution split a skewed value's partition.
    """
    rides = parse_messages(messages, keep=["value", "topic", "partition", "offset", "timestamp"]).where(
        F.col("ride_id").isNotNull()
    ).select("value", "topic", "partition", "offset", "timestamp")
    position = ["timestamp", "partition", "offset"]
    # Smallest position first, a missing field ordering after any value.
    ordered = F.struct(*[e for c in position for e in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])
    firsts = rides.groupBy(F.col("value").alias("f_value")).agg(F.min(ordered).alias("first"))
    joined = rides.join(firsts, F.col("value") == F.col("f_value"))
    is_first = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in position])
    return joined.where(~is_first).select(
        "topic",
        "partition",
        "offset",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def rides_in_both(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Ride ids present in both flows with their row count in each (redeliveries counted)."""
    in_history = (
        history.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.count(F.lit(1)).alias("history_rows"))
    )
    in_messages = (
        parse_messages(messages)
        .where(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("message_rows"))
    )
    return in_history.join(in_messages, "ride_id")


def unmatched_lookup_ids(stage: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per lookup and non-null ride id value that no lookup row carries: the rides holding it.

    The rides are read once: each row contributes its six (lookup, id) pairs,
    which are counted with a partial aggregate and then anti-joined to the
    known ids, a set bounded by the lookups and broadcast after a size check.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("lookup_name"), F.col(col).alias("id"))
                for name, col in LOOKUP_RIDE_KEYS.items()
            ]
        )
    )
    counts = (
        stage.select(pairs.alias("p"))
        .select("p.*")
        .where(F.col("id").isNotNull())
        .groupBy("lookup_name", "id")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    known = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("k_name"), F.col(LOOKUPS[name][0]).cast("long").alias("k_id"))
            for name, df in lookups.items()
        ],
    ).distinct()
    known = broadcast_if_small({"known": known})["known"]
    return counts.join(
        known, (F.col("lookup_name") == F.col("k_name")) & (F.col("id") == F.col("k_id")), "left_anti"
    )


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Messages whose ride was booked more than the watermark delay before the message time."""
    rides = parse_messages(messages, keep=["topic", "partition", "offset", "timestamp"])
    late = F.col("booking_timestamp").isNotNull() & (
        F.col("booking_timestamp") < F.col("timestamp") - F.expr(LATE_AFTER)
    )
    lag_micros = F.unix_micros("timestamp") - F.unix_micros("booking_timestamp")
    return rides.where(late).select(
        "topic",
        "partition",
        "offset",
        "ride_id",
        "booking_timestamp",
        "timestamp",
        F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def quarantined_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason."""
    return (
        messages.select(
            "topic", "partition", "offset", "timestamp", decode_value("value").alias("value"),
            payload_problem("value").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def sound_payloads(messages: DataFrame) -> DataFrame:
    """The other messages, unchanged: those whose value is one JSON object."""
    return messages.where(payload_problem("value").isNull())


# What ``schema_of_variant`` calls JSON values that fit a column's type. Numbers with a fraction are
# decimals or doubles, and so are integers beyond 64 bits.
FITTING_KINDS = {"string": ["STRING"], "double": ["BIGINT", "DECIMAL", "DOUBLE"], "bigint": ["BIGINT"]}


def schema_drift(messages: DataFrame, expected: StructType) -> DataFrame:
    """Per field of ``expected`` or of any message: messages with and without it, and how many have a value of another type.

    Only messages that are one JSON object count. A null fits every type.
    """
    spark = messages.sparkSession
    parsed = F.try_parse_json(F.col("value").cast("string"))
    objects = sound_payloads(messages).select(F.try_variant_get(parsed, "$", "map<string,variant>").alias("fields"))
    found = objects.select(F.explode("fields").alias("field", "value")).select(
        "field", F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0).alias("kind")
    )
    kinds = [(f.name, f.dataType.simpleString(), FITTING_KINDS[f.dataType.simpleString()]) for f in expected.fields]
    columns = spark.createDataFrame(kinds, "field string, expected_type string, fitting array<string>")
    counts = found.groupBy("field", "kind").count()
    fits = (F.col("kind") == "VOID") | F.array_contains("fitting", F.col("kind"))
    total = objects.count()
    present = F.coalesce(F.sum("count"), F.lit(0))
    return (
        counts.join(columns, "field", "full")
        .groupBy("field", "expected_type")
        .agg(
            present.alias("present"),
            (F.lit(total) - present).alias("absent"),
            F.when(F.col("expected_type").isNotNull(), F.coalesce(F.sum(F.when(~fits, F.col("count"))), F.lit(0))).alias("mistyped"),
        )
    )


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Pairs of rides that one driver drove at the same time; ``rides`` holds each ride once.

    Two rides overlap when the later pickup falls into the earlier ride. So each ride is laid over time
    slots at least as long as itself, two at most, and meets the pickups in them. Only lengths that
    occur are looked up. A driver's rides are spread over slots, however many there are.
    """
    pickup, dropoff = (F.unix_micros(parse_ride_time(f"{end}_timestamp")) for end in ("pickup", "dropoff"))
    known = F.col("ride_id").isNotNull() & F.col("driver_id").isNotNull()
    times = rides.where(known).select("driver_id", "ride_id", pickup.alias("pickup"), dropoff.alias("dropoff")).where("dropoff > pickup")
    # Twice the shortest slot, four times, ... for longer rides.
    doublings = F.greatest(F.lit(0), F.ceil(F.log2((F.col("dropoff") - F.col("pickup")) / SHORTEST_SLOT)))
    times = times.withColumn("slot", (F.pow(F.lit(2), doublings) * SHORTEST_SLOT).cast("long"))
    lengths = [row.slot for row in times.select("slot").distinct().collect()]  # a few dozen at most
    earlier = times.select(
        "driver_id", "slot", F.explode(F.expr("sequence(pickup div slot, (dropoff - 1) div slot)")).alias("number"),
        F.col("ride_id").alias("first_ride_id"), F.col("pickup").alias("first_pickup"), F.col("dropoff").alias("first_dropoff"),
    )
    later = times.drop("slot").select("*", F.explode(F.array(*map(F.lit, lengths)).cast("array<long>")).alias("slot")).withColumn("number", F.expr("pickup div slot"))
    follows = (F.col("pickup") > F.col("first_pickup")) | ((F.col("pickup") == F.col("first_pickup")) & (F.col("ride_id") > F.col("first_ride_id")))
    pairs = earlier.join(later, ["driver_id", "slot", "number"]).where(follows & (F.col("pickup") < F.col("first_dropoff")))
    return pairs.select(
        "driver_id",
        "first_ride_id",
        F.col("ride_id").alias("second_ride_id"),
        F.timestamp_micros("pickup").alias("overlap_start"),
        F.timestamp_micros(F.least("dropoff", "first_dropoff")).alias("overlap_end"),
    )


def ride_fanout(stage: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per non-null ride id: staged rows and the wide-table rows plain joins make of them.

    A staged row's fanout is the product over the six lookups of max(1, rows
    with its id). Lookup row counts per id are tiny and broadcast; the rides
    are read once and never shuffled before the final partial aggregate.
    """
    per_id = {
        name: df.groupBy(F.col(LOOKUPS[name][0]).alias(f"{name}__id")).agg(
            F.count(F.lit(1)).alias(f"{name}__rows")
        )
        for name, df in lookups.items()
    }
    per_id = broadcast_if_small(per_id)
    rows = stage.where(F.col("ride_id").isNotNull()).select("ride_id", *LOOKUP_RIDE_KEYS.values())
    fanout = F.lit(1).cast("long")
    for name, ride_col in LOOKUP_RIDE_KEYS.items():
        rows = rows.join(per_id[name], F.col(ride_col) == F.col(f"{name}__id"), "left")
        fanout = fanout * F.greatest(F.coalesce(F.col(f"{name}__rows"), F.lit(0)), F.lit(1)).cast("long")
    return rows.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum(fanout).cast("long").alias("obt_rows")
    )
