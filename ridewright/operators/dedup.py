"""Keeping one row per key by an explicit order.

``first_per_key`` is ``row_number() == 1`` over a window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key: a key that holds a third of all rows costs one row per
task in the exchange, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Iterable[str | Column]) -> list[Column]:
    """Sort keys: each column ascending, nulls after values."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal to nulls): the first by ``order``.

    Give ``order`` enough columns to break every tie if the result must not
    depend on how the input was split into tasks or batches.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")


def first_by_time(df: DataFrame, keys: list[str], time_col: str, tie_columns: list[str]) -> DataFrame:
    """First row per key: the earliest ``time_col`` (nulls last), then ``tie_columns``
    ascending with nulls last.
    """
    return first_per_key(df, keys, ascending_nulls_last([time_col, *tie_columns]))
