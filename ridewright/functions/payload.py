"""Ride payloads: broker message bytes to typed ride columns and back.

Parsing is permissive, as a streaming ingest has to be: a value that is not one
JSON object yields a row of nulls, a mistyped field is null on its own, and
unknown or wrongly cased names are ignored. ``payload_problem`` tells those
cases apart so they can be set aside instead of staged as blank rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ridewright.functions.timestamps import ISO_MICROS_FORMAT, format_iso, parse_ride_time
from ridewright.schemas import RIDE_COLUMNS, RIDE_FIELDS

# Payload schema used by the JSON reader: booking time stays text and goes
# through the same ride-time parser as the historical flow.
PAYLOAD_SCHEMA = StructType(
    [StructField(n, StringType() if n == "booking_timestamp" else t, True) for n, t in RIDE_FIELDS]
)

# Reasons a message value cannot be staged, in the order they are tested.
PROBLEM_NULL, PROBLEM_EMPTY, PROBLEM_INVALID, PROBLEM_NOT_OBJECT = "null", "empty", "invalid", "not_object"


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; null stays null and zero bytes give ''."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


# Spark's JSON reader stops after the first value and accepts single quotes and
# NaN; these options plus the wrapping below make the validity test strict.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _fingerprint(text: Column) -> Column:
    """A value of the text that the text itself cannot contain by accident (its 64-bit hash)."""
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """True when the text is exactly one valid JSON value, surrounding white space allowed.

    The text is wrapped as ``[<text>,"<fingerprint>"]`` and read as an array.
    Only a single valid value gives exactly two elements with the fingerprint
    second: trailing junk (``{...} x``), a second value (``{...}{...}``) or
    broken text makes the array unreadable, and text that closes the array
    early (``{...},{}]``) leaves its own element second instead.
    """
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), _fingerprint(text), F.lit('"]')), "array<string>", _STRICT
    )
    return F.coalesce((F.size(wrapped) == 2) & (wrapped.getItem(1) == _fingerprint(text)), F.lit(False))


def parse_ride_payload(
    df: DataFrame,
    text: Column,
    keep: list[str] | None = None,
    strict_times: bool = False,
    object_flag: str | None = None,
) -> DataFrame:
    """``keep`` columns of ``df``, then the 43 typed ride columns parsed from ``text``.

    Every ride column is null unless the text is exactly one JSON object. One
    strict parse per row does both jobs: the text is read as
    ``[<text>,{"ride_id":"<fingerprint>"}]``, an array of rides, which has
    exactly two elements, the second carrying the text's fingerprint, only when
    the text is a single valid JSON value (see ``is_json``); the first element is
    the ride. With ``object_flag`` the result also carries that test as a
    boolean column.
    """
    keep = keep or []
    fingerprint = _fingerprint(text)
    sentinel = F.concat(F.lit(',{"ride_id":"'), fingerprint, F.lit('"}]'))
    wrapped = F.from_json(F.concat(F.lit("["), text, sentinel), ArrayType(PAYLOAD_SCHEMA), _STRICT)
    # The parse gets its own projection so that it runs once per row: Spark keeps
    # a non-trivial expression used twice below in a separate step.
    read = df.select(
        *keep, text.rlike(r"^\s*\{").alias("__opens"), fingerprint.alias("__fingerprint"), wrapped.alias("__rides")
    )
    one_object = F.coalesce(
        F.col("__opens")
        & (F.size("__rides") == 2)
        & (F.col("__rides").getItem(1).getField("ride_id") == F.col("__fingerprint")),
        F.lit(False),
    )
    flag = [one_object.alias(object_flag)] if object_flag else []
    parsed = read.select(*keep, F.when(one_object, F.col("__rides").getItem(0)).alias("__ride"), *flag)
    fields = [
        (parse_ride_time(F.col("__ride.booking_timestamp"), strict=strict_times) if n == "booking_timestamp"
         else F.col(f"__ride.{n}")).alias(n)
        for n in RIDE_COLUMNS
    ]
    return parsed.select(*keep, *fields, *([object_flag] if object_flag else []))


def payload_problem(value: Column | str = "value") -> Column:
    """Why a message value is not one JSON object, or null when it is.

    'null' for a null value, 'empty' for zero bytes, 'invalid' for text that is
    not JSON (truncated text included), 'not_object' for valid JSON of another
    kind. White space around valid JSON does not matter.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return (
        F.when(v.isNull(), F.lit(PROBLEM_NULL))
        .when(F.octet_length(v) == 0, F.lit(PROBLEM_EMPTY))
        .when(~is_json(text), F.lit(PROBLEM_INVALID))
        .when(~text.rlike(r"^\s*\{"), F.lit(PROBLEM_NOT_OBJECT))
        .otherwise(F.lit(None).cast("string"))
    )


def encode_ride(columns: list[str] | None = None) -> Column:
    """One JSON object per ride holding every field by name, nulls written as null,
    booking time as producer ISO text (fraction left out when zero).
    """
    names = columns or RIDE_COLUMNS
    fields = [format_iso("booking_timestamp").alias(n) if n == "booking_timestamp" else F.col(n) for n in names]
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS_FORMAT},
    )
