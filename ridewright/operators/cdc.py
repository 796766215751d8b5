"""Change-data-capture merges for type-1 and type-2 dimensions.

Both merges are pure functions of (stored rows, change rows), and both pick
their result by a total order, so applying the same changes twice, in another
batching, or in another order gives the same table. That is what lets a
streaming job replay a micro-batch after a failure without harm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewright.operators.dedup import ascending_nulls_last, first_per_key


def _keys_present(keys: list[str]) -> Column:
    """True unless every key column is null (such rows cannot be addressed)."""
    return reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys])


def apply_scd1(
    stored: DataFrame | None,
    changes: DataFrame,
    keys: list[str],
    order: list[Column],
    null_keys_are_values: bool = False,
) -> DataFrame:
    """Type-1 upsert: one row per key (nulls compared null-safely), the first by ``order``.

    ``order`` decides which row wins: put the sequence first (descending for
    latest-wins, ascending for first-wins) and break ties with the remaining
    columns. Rows whose keys are all null are set aside, unless
    ``null_keys_are_values`` makes the all-null key one more key. The result is
    ``stored`` with the changed keys replaced, and is identical however the
    changes are split into batches.
    """
    incoming = changes if null_keys_are_values else changes.where(_keys_present(keys))
    combined = incoming if stored is None else stored.unionByName(incoming)
    return first_per_key(combined, keys, order)


def apply_scd2(
    stored: DataFrame | None,
    changes: DataFrame,
    keys: list[str],
    sequence: str,
    labels: list[str],
    start_col: str = "__START_AT",
    end_col: str = "__END_AT",
) -> DataFrame:
    """Type-2 history: every distinct (keys, sequence) is one version.

    A version whose changes carry several label sets keeps the smallest,
    ascending with nulls last. ``start_col`` is the version's sequence value and
    ``end_col`` the next greater sequence of the same key, null for the newest:
    half-open intervals that tile each key's timeline. The whole timeline of
    every key is recomputed, so a version arriving out of order splits the
    interval it falls in and a repeated version changes nothing. Rows with a null
    sequence or all keys null are set aside.
    """
    columns = [*keys, sequence, *labels]
    incoming = changes.where(_keys_present(keys) & F.col(sequence).isNotNull()).select(*columns)
    versions = incoming if stored is None else stored.select(*columns).unionByName(incoming)
    versions = first_per_key(versions, [*keys, sequence], ascending_nulls_last(labels))
    following = F.lead(sequence).over(Window.partitionBy(*keys).orderBy(sequence))
    return versions.withColumn(start_col, F.col(sequence)).withColumn(end_col, following)


def changed_versions(
    rows: DataFrame,
    keys: list[str],
    sequence: str,
    values: list[str],
    start_col: str = "__START_AT",
    end_col: str = "__END_AT",
) -> DataFrame:
    """Type-2 history that opens a version only where ``values`` change from a key's row before.

    ``rows`` hold each (keys, sequence) once. Nulls equal nulls, and a return to earlier values opens
    a version. The bounds are half-open; the newest version has no end.
    """
    timeline = Window.partitionBy(*keys).orderBy(sequence)
    before = F.lag(F.struct(*values)).over(timeline)
    opens = rows.withColumn("__before", before).where(~F.col("__before").eqNullSafe(F.struct(*values))).drop("__before")
    return opens.withColumn(start_col, F.col(sequence)).withColumn(end_col, F.lead(sequence).over(timeline))
