"""The wide ride table (OBT): each staged ride enriched from the six lookups.

The joins are declared as a spec (see ``operators.denormalize``) so that the
same definition serves batch jobs, the streaming refresh and ad-hoc filtered
variants. Lookups are small and broadcast after a size check, so the rides are
never shuffled for enrichment.

Lookup versions: with ``versions="latest"`` each lookup is reduced first
(identical rows once; cities only at their newest ``updated_at``); with
``versions="all"`` every loaded row joins, so repeated loads multiply rides,
exactly as plain left joins over append-only lookup tables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.operators.denormalize import SpecEntry, denormalize
from ridewright.operators.lookups import (
    broadcast_if_small,
    distinct_rows,
    in_one_task,
    latest_versions,
    small_tables,
    typed_city_map,
)
from ridewright.schemas import RIDE_COLUMNS

VERSIONS = ("latest", "all")


def prepared_lookups(lookups: dict[str, DataFrame], versions: str = "latest") -> dict[str, DataFrame]:
    """The six lookups ready to join: city times typed, reduced when ``latest``, broadcast when small."""
    if versions not in VERSIONS:
        raise ValueError(f"versions must be one of {VERSIONS}")
    # Size is checked on the raw lookups: reducing them can only shrink them.
    small = small_tables(lookups)
    ready = {name: in_one_task(df) if name in small else df for name, df in lookups.items()}
    if "city_map" in ready:
        ready["city_map"] = typed_city_map(ready["city_map"])
    if versions == "latest":
        ready = {name: distinct_rows(df) for name, df in ready.items()}
        if "city_map" in ready:
            ready["city_map"] = latest_versions(ready["city_map"], "city_id", "updated_at")
    return {name: F.broadcast(df) if name in small else df for name, df in ready.items()}


def ride_spec(
    rides: DataFrame,
    lookups: dict[str, DataFrame],
    predicates: dict[str, str] | None = None,
) -> list[SpecEntry]:
    """The wide table's join spec: rides, then make, type, status, payment, pickup city, reason.

    Lookups missing from ``lookups`` are left out of the spec. ``predicates``
    optionally maps an entry alias (rides, make, type, status, payment, city,
    reason) to a SQL predicate applied after all joins.
    """
    p = predicates or {}
    entries = [
        ("vehicle_make_map", "make", ["make.vehicle_make"], "rides.vehicle_make_id = make.vehicle_make_id"),
        (
            "vehicle_type_map", "type",
            ["type.vehicle_type", "type.description", "type.base_rate", "type.per_mile", "type.per_minute"],
            "rides.vehicle_type_id = type.vehicle_type_id",
        ),
        ("ride_status_map", "status", ["status.ride_status"], "rides.ride_status_id = status.ride_status_id"),
        (
            "payment_method_map", "payment",
            ["payment.payment_method", "payment.is_card", "payment.requires_auth"],
            "rides.payment_method_id = payment.payment_method_id",
        ),
        (
            "city_map", "city",
            ["city.city AS pickup_city", "city.state", "city.region", "city.updated_at AS city_updated_at"],
            "rides.pickup_city_id = city.city_id",
        ),
        (
            "cancel_reason_map", "reason", ["reason.cancellation_reason"],
            "rides.cancellation_reason_id = reason.cancellation_reason_id",
        ),
    ]
    spec = [SpecEntry(rides, "rides", [f"rides.`{c}`" for c in RIDE_COLUMNS], where=p.get("rides"))]
    for name, alias, select, on in entries:
        if name in lookups:
            spec.append(SpecEntry(lookups[name], alias, select, on=on, where=p.get(alias)))
    return spec


def spread_for_fanout(rides: DataFrame) -> DataFrame:
    """Spread a batch input over at least as many partitions as the cluster has cores.

    Joining every loaded lookup version multiplies each ride many times over,
    all inside the tasks that read the rides. When the input arrives in fewer
    partitions than there are cores (a few large files), the output would be
    produced by a few tasks; a round-robin repartition of the (much smaller)
    input lets every core share it. Inputs that are already split finely, as
    large tables are, are left alone.
    """
    if rides.isStreaming:
        return rides
    try:
        cores = rides.sparkSession.sparkContext.defaultParallelism
        partitions = rides.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as it is
        return rides
    return rides.repartition(cores) if partitions < cores else rides


def enrich_rides(
    rides: DataFrame,
    lookups: dict[str, DataFrame],
    versions: str = "latest",
    predicates: dict[str, str] | None = None,
) -> DataFrame:
    """The 58-column wide table: the 43 ride columns, then 15 lookup columns."""
    if versions == "all":
        rides = spread_for_fanout(rides)
    return denormalize(ride_spec(rides, prepared_lookups(lookups, versions), predicates))


def enrich_rides_with(
    rides: DataFrame, lookups: dict[str, DataFrame], needed: list[str], versions: str = "latest"
) -> DataFrame:
    """The ride columns plus the columns of the ``needed`` lookups only, in wide-table order.

    For consumers that keep one row per key by a total order (the dimensions and
    the fact), the wide table's extra rows from other lookups only repeat rows,
    so leaving those joins out gives the same result with fewer broadcasts.
    """
    ready = prepared_lookups({name: lookups[name] for name in needed}, versions) if needed else {}
    return denormalize(ride_spec(rides, ready))


def keep_ride_columns_after_type_make(rides: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Rides left-joined to every vehicle type and make row, returning only ride columns.

    Not a semi join: a ride repeats once per matching type row times matching make row.
    """
    ready = broadcast_if_small(
        {"vehicle_type_map": lookups["vehicle_type_map"], "vehicle_make_map": lookups["vehicle_make_map"]}
    )
    spec = [
        SpecEntry(rides, "rides", [f"rides.`{c}`" for c in RIDE_COLUMNS]),
        SpecEntry(ready["vehicle_type_map"], "type", [], on="rides.vehicle_type_id = type.vehicle_type_id"),
        SpecEntry(ready["vehicle_make_map"], "make", [], on="rides.vehicle_make_id = make.vehicle_make_id"),
    ]
    return denormalize(spec)
