"""Lookup tables: reduction of repeated loads and size-checked broadcasting.

Lookups are appended whole on every load, so the same id can carry identical
copies or genuinely different versions. They are small by nature, but nothing
stops a bad load from making one large, so a lookup is broadcast only after its
row count has been measured against a bound; beyond it the join is left to
Spark's planner (sort-merge, or broadcast when its own statistics allow).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewright.functions.timestamps import parse_instant
from ridewright.operators.dedup import ascending_nulls_last, first_per_key

# Largest lookup, in rows, that is shipped whole to every task (a few MB for
# lookup rows, in line with Spark's own 10 MB broadcast threshold).
BROADCAST_MAX_ROWS = 100_000


def typed_city_map(city_map: DataFrame) -> DataFrame:
    """The city lookup with ``updated_at`` read as the instant its ISO text and offset name."""
    return city_map.withColumn("updated_at", parse_instant("updated_at"))


def distinct_rows(lookup: DataFrame) -> DataFrame:
    """Identical rows count once."""
    return lookup.dropDuplicates()


def latest_versions(lookup: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Distinct rows, keeping per id only those with the greatest ``time_col``.

    An id whose rows all have a null time keeps them; rows tied on the greatest
    time with different labels are all kept.
    """
    rows = distinct_rows(lookup)
    newest = F.max(time_col).over(Window.partitionBy(id_col))
    return (
        rows.withColumn("__newest", newest)
        .where((F.col(time_col) == F.col("__newest")) | F.col("__newest").isNull())
        .drop("__newest")
    )


def newest_vehicle_types(loads: DataFrame) -> DataFrame:
    """One row per vehicle type: that of the newest load (``loaded_at``) with the type.

    Rows that a load repeats with other values go by their columns ascending, nulls last.
    """
    values = ["vehicle_type", "description", "base_rate", "per_mile", "per_minute"]
    order = [F.col("loaded_at").desc_nulls_last(), *ascending_nulls_last(values)]
    return first_per_key(loads, ["vehicle_type_id"], order).select("vehicle_type_id", *values)


# Row counts already measured, by (plan, input files). Files of a Parquet table are
# immutable once written, so the same plan over the same files has the same count;
# an appended load adds a file and so gets measured again.
_MEASURED: dict[tuple[int, tuple[str, ...]], int] = {}


def _identity(df: DataFrame) -> tuple[int, tuple[str, ...]] | None:
    """(plan hash, input files), or None when the session cannot tell (nothing is memoized)."""
    try:
        return df.semanticHash(), tuple(sorted(df.inputFiles()))
    except Exception:
        return None


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each table, measured together in one Spark job (one aggregate over a union)."""
    keys = {name: _identity(df) for name, df in tables.items()}
    missing = {name: df for name, df in tables.items() if keys[name] is None or keys[name] not in _MEASURED}
    if missing:
        tagged = reduce(DataFrame.union, [df.select(F.lit(name).alias("name")) for name, df in missing.items()])
        found = {r["name"]: r["count"] for r in tagged.groupBy("name").count().collect()}
        fresh = {name: found.get(name, 0) for name in missing}
        _MEASURED.update({keys[name]: n for name, n in fresh.items() if keys[name] is not None})
    else:
        fresh = {}
    return {name: fresh[name] if name in fresh else _MEASURED[keys[name]] for name in tables}


def small_tables(tables: dict[str, DataFrame], max_rows: int | None = None) -> set[str]:
    """Names of the tables whose measured row count is within ``max_rows``
    (``BROADCAST_MAX_ROWS`` when not given).
    """
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return {name for name, n in row_counts(tables).items() if n <= bound}


def broadcast_if_small(tables: dict[str, DataFrame], max_rows: int | None = None) -> dict[str, DataFrame]:
    """Mark each table for broadcast when its measured row count is within ``max_rows``."""
    small = small_tables(tables, max_rows)
    return {name: F.broadcast(df) if name in small else df for name, df in tables.items()}


def in_one_task(df: DataFrame) -> DataFrame:
    """A table of proven small size gathered into one partition.

    One partition satisfies every distribution an aggregate or window asks
    for, so reducing it (distinct, newest per id) needs no shuffle at all.
    Only for tables whose size has been checked.
    """
    return df.coalesce(1)
