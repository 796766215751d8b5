"""Incremental star-schema refresh: each wide-table micro-batch goes into the five type-1 dimensions,
the location history and the fact, in that order.

The targets keep each batch's winning rows (``streaming.changes``), with the orders of ``plans.star``.
So the tables end up the same as the batch definitions over all rides, whatever the batching, and a
replayed batch changes nothing. The targets are the state: no state store holds every ride id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewright.operators.cdc import changed_versions
from ridewright.operators.dedup import ascending_nulls_last, first_per_key
from ridewright.plans import reports, star
from ridewright.schemas import DIM_LOCATION, FACT_COLUMNS, FACT_KEYS, RIDE_COLUMNS
from ridewright.streaming.changes import UpsertTarget


def keyed_target(
    spark: SparkSession,
    path: str,
    changes: Callable[[DataFrame], DataFrame],
    keys: list[str],
    order: Callable[[], list[Column]],
    columns: list[str],
) -> UpsertTarget:
    """A type-1 target: per ``keys`` (nulls equal) the first row by ``order``; its public columns are ``columns``."""
    return UpsertTarget(
        spark, path, changes, lambda rows: first_per_key(rows, keys, order()), lambda rows: rows.select(*columns)
    )


def ride_dedup(spark: SparkSession, path: str) -> UpsertTarget:
    """Each staged ride once across all micro-batches (null ride ids as one value): its first
    version by booking time, however late a repeat arrives. No watermark bounds it: the
    target table itself is the deduplication state.
    """
    others = [c for c in RIDE_COLUMNS if c not in ("ride_id", "booking_timestamp")]
    return keyed_target(
        spark,
        path,
        lambda batch: batch.select(*RIDE_COLUMNS),
        ["ride_id"],
        lambda: ascending_nulls_last(["booking_timestamp", *others]),
        RIDE_COLUMNS,
    )


def city_demand(spark: SparkSession, path: str) -> UpsertTarget:
    """Hourly demand per pickup city. The rides behind it are stored once each, so a late, repeated or
    changed one corrects its hour however long ago that was.
    """
    target = ride_dedup(spark, path)
    target.public = reports.hourly_demand
    return target


def city_change_feed(spark: SparkSession, path: str, read_city_map: Callable[[], DataFrame]) -> UpsertTarget:
    """Staged rides turned into a city change feed: each (pickup city, update time) once,
    nulls as values, the smallest label set winning.
    """
    return keyed_target(
        spark,
        path,
        lambda batch: star.pickup_city_rows(batch, read_city_map()),
        ["pickup_city_id", "city_updated_at"],
        lambda: ascending_nulls_last(["pickup_city", "region", "state"]),
        DIM_LOCATION,
    )


def latest_driver_merge(spark: SparkSession, path: str) -> UpsertTarget:
    """Latest-wins driver upsert over staged rides, sequenced by booking time (``sequence``)."""
    return keyed_target(
        spark,
        path,
        star.driver_changes,
        ["driver_id"],
        lambda: [F.col("sequence").desc(), *ascending_nulls_last(star.DRIVER_VALUES)],
        ["driver_id", *star.DRIVER_VALUES, "sequence"],
    )


def driver_history(spark: SparkSession, path: str) -> UpsertTarget:
    """Every version of each driver's values, sequenced by booking time.

    A row per driver and booking time stays stored, also where nothing changed: a late booking with
    other values may fall between two equal ones and so split their version.
    """
    return UpsertTarget(
        spark,
        path,
        star.driver_changes,
        lambda rows: first_per_key(rows, ["driver_id", "sequence"], ascending_nulls_last(star.DRIVER_VALUES)),
        lambda rows: changed_versions(rows, ["driver_id"], "sequence", star.DRIVER_VALUES).drop("sequence"),
    )


def location_history(spark: SparkSession, path: str, read_city_map: Callable[[], DataFrame]) -> UpsertTarget:
    """Type-2 history of the cities that rides start in."""
    labels = ["pickup_city", "region", "state"]
    return UpsertTarget(
        spark,
        path,
        lambda batch: star.pickup_city_rows(batch, read_city_map()),
        lambda rows: first_per_key(rows, ["pickup_city_id", "city_updated_at"], ascending_nulls_last(labels)),
        star.location_versions,
    )


def dimension_target(spark: SparkSession, path: str, columns: list[str]) -> UpsertTarget:
    """A type-1 dimension whose key is the first of ``columns``; the first seen values win."""
    return keyed_target(
        spark, path, lambda batch: star.dimension_changes(batch, columns), columns[:1], lambda: star.first_seen_order(columns), columns
    )


def fact_target(spark: SparkSession, path: str) -> UpsertTarget:
    return keyed_target(spark, path, star.fact_changes, FACT_KEYS, star.fact_order, FACT_COLUMNS)


def merge_stream(stream: DataFrame, writer, checkpoint: str) -> StreamingQuery:
    """Run a ``foreachBatch`` writer over a stream until its input is drained."""
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class StarSchemaRefresh:
    """``foreachBatch`` writer over the wide-table stream.

    ``read_city_map`` is called per batch so that city updates loaded while the
    stream runs reach the location history.
    """

    def __init__(self, spark: SparkSession, root: str, read_city_map: Callable[[], DataFrame]):
        self.root = root.rstrip("/")
        self.targets = {name: dimension_target(spark, f"{self.root}/{name}", cols) for name, cols in star.TYPE1_DIMENSIONS.items()}
        self.targets["dim_location"] = location_history(spark, f"{self.root}/dim_location", read_city_map)
        self.targets["fact"] = fact_target(spark, f"{self.root}/fact")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for target in self.targets.values():
                target.apply(batch, batch_id)
        finally:
            batch.unpersist()

    def compact(self) -> None:
        for target in self.targets.values():
            target.compact()

    def tables(self) -> dict[str, DataFrame | None]:
        """Current public rows of each target."""
        return {name: target.current() for name, target in self.targets.items()}

    def register_views(self) -> list[str]:
        """Expose each written target to SQL as a temporary view under its name."""
        written = {name: df for name, df in self.tables().items() if df is not None}
        for name, df in written.items():
            df.createOrReplaceTempView(name)
        return list(written)
