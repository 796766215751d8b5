"""Staging: historical rides and live messages as one table of 43 typed columns.

Both flows are appended as they are, UNION ALL: a ride present in both, or
delivered twice, stays several rows. Deduplication belongs to the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.functions.payload import decode_value, parse_ride_payload
from ridewright.functions.timestamps import parse_ride_time
from ridewright.schemas import RIDE_COLUMNS

ENVELOPE_POSITION = ["topic", "partition", "offset", "timestamp"]


def stage_history(history: DataFrame, strict: bool = False) -> DataFrame:
    """Historical rides with ``booking_timestamp`` converted from text (UTC).

    Lenient: text that is no valid ride time becomes null. Strict: the job fails on it.
    """
    return history.select(
        *[
            parse_ride_time("booking_timestamp", strict=strict).alias(c) if c == "booking_timestamp" else F.col(c)
            for c in RIDE_COLUMNS
        ]
    )


def parse_messages(
    messages: DataFrame, keep: list[str] | None = None, strict: bool = False, object_flag: str | None = None
) -> DataFrame:
    """``keep`` envelope columns, then the 43 ride columns parsed from each message value.

    A value that is not one JSON object gives 43 nulls; nothing is dropped.
    ``object_flag`` names an extra boolean column telling whether it was one.
    """
    return parse_ride_payload(messages, decode_value("value"), keep=keep, strict_times=strict, object_flag=object_flag)


def stage_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """The event flow of staging: one row of 43 ride columns per message."""
    return parse_messages(messages, strict=strict)


def stage_rides(history: DataFrame, messages: DataFrame, strict: bool = False) -> DataFrame:
    """Both flows appended into one staging table, every row kept."""
    return stage_history(history, strict).unionByName(stage_messages(messages, strict))
