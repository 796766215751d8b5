"""Reports over the star schema and the staged rides.

Money totals are summed as whole cents in a long, so they are exact and do not
depend on how partial sums are combined across tasks. Every aggregation is
partial before its shuffle, so the shared guest passenger, which holds a large
share of all rides, costs one partial row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewright.functions.numbers import exact_money_sum
from ridewright.functions.timestamps import month_start
from ridewright.plans.checks import CANCELLED
from ridewright.plans.history import current_versions

# Relative standard deviation asked of the distinct-passenger sketch. With 1%
# the 5% bound for 95% of groups is five standard deviations away.
PASSENGER_SKETCH_RSD = 0.01


def left_join_nonnull_key(left: DataFrame, right: DataFrame, key: str, right_key: str) -> DataFrame:
    """Left join on one key, routing rows with a null key around the join.

    A null key never matches, yet a shuffle join hashes all of them into one
    task; sending them past the join keeps that task from growing with them.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, F.col(key) == F.col(right_key), "left")
    unmatched = left.where(F.col(key).isNull())
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched)


def revenue_by_region_month(fact: DataFrame, booking: DataFrame, location: DataFrame) -> DataFrame:
    """Rides, fare total and tip total per (current pickup region, booking month).

    ``booking`` needs only ride_id and booking_timestamp, one row per ride: the
    booking dimension, or ``star.first_booking_times`` which gives the same
    times without building the dimension.
    """
    times = booking.select(F.col("ride_id").alias("b_ride_id"), F.col("booking_timestamp").alias("b_time"))
    regions = current_versions(location).select(F.col("pickup_city_id").alias("c_city"), F.col("region").alias("c_region"))
    rows = left_join_nonnull_key(
        fact.select("ride_id", "pickup_city_id", "total_fare", "tip_amount"), times, "ride_id", "b_ride_id"
    )
    return (
        rows.join(regions, F.col("pickup_city_id") == F.col("c_city"), "left")
        .groupBy(F.col("c_region").alias("region"), month_start("b_time").alias("booking_month"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            exact_money_sum("total_fare").alias("fare_total"),
            exact_money_sum("tip_amount").alias("tip_total"),
        )
    )


def top_drivers(fact: DataFrame, drivers, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the highest fare totals, ranked 1..k.

    Ties go to the smaller driver id; a driver whose fares are all null ranks
    last. Ordering plus limit runs as a per-task top-k merged once, so only k
    rows per task reach the final step, and only those k rows meet the driver
    dimension (broadcast: at most k rows by construction). ``drivers`` is the
    driver dimension, or a function that builds it from a DataFrame of the k
    driver ids, so that only those drivers' rows are ranked.
    """
    totals = (
        fact.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("rides"), exact_money_sum("total_fare").alias("fare_total"))
    )
    top = totals.orderBy(F.col("fare_total").desc_nulls_last(), F.col("driver_id").asc()).limit(k)
    top_ids = F.broadcast(top.select(F.col("driver_id").alias("d_id")))
    dimension = drivers(top_ids) if callable(drivers) else drivers
    names = dimension.select(F.col("driver_id").alias("d_id"), F.col("driver_name"))
    top_names = names.join(top_ids, "d_id", "left_semi")
    ranked = top.join(F.broadcast(top_names), F.col("driver_id") == F.col("d_id"), "left")
    rank = F.row_number().over(Window.orderBy(F.col("fare_total").desc_nulls_last(), F.col("driver_id").asc()))
    return ranked.select(
        rank.cast("int").alias("rank"), "driver_id", "driver_name", "rides", "fare_total"
    ).orderBy("rank")


def distinct_passengers_estimate(stage: DataFrame, rsd: float = PASSENGER_SKETCH_RSD) -> DataFrame:
    """Exact ride counts and a HyperLogLog++ estimate of distinct passengers per
    (pickup city, booking month); null ids or months form their own groups.
    """
    return stage.groupBy("pickup_city_id", month_start("booking_timestamp").alias("booking_month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("passenger_id", rsd).alias("approx_passengers"),
    )


def passenger_totals(fact: DataFrame) -> DataFrame:
    """Per non-null passenger: fact rows, distinct drivers and exact fare total."""
    return (
        fact.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.countDistinct("driver_id").alias("drivers"),
            exact_money_sum("total_fare").alias("fare_total"),
        )
    )


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Rides, cancellations and mean surge per pickup city and UTC hour of booking; ``rides`` holds each ride once."""
    known = rides.where(F.col("ride_id").isNotNull() & F.col("booking_timestamp").isNotNull())
    return known.groupBy("pickup_city_id", F.date_trunc("hour", "booking_timestamp").alias("hour_start")).agg(
        F.count("*").alias("rides"),
        F.count_if(F.col("ride_status_id") == CANCELLED).alias("cancelled"),
        F.avg("surge_multiplier").alias("surge_avg"),
    )
