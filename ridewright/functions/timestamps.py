"""Conversions between ride time text and timestamps.

Ride times travel as ISO-8601 text without a zone and mean UTC; city update
times carry an explicit offset. All functions here are built-in column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride time text accepted by the lenient parser: calendar date, 'T' or one space,
# hh:mm:ss, an optional fraction of up to six digits and an optional trailing Z.
# ``\z`` is the very end of the text (``$`` would also match before a final line feed).
RIDE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# Text layout the producer writes: microseconds always, zone never.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ride_time(c: Column | str, strict: bool = False) -> Column:
    """ISO ride time text to a UTC timestamp.

    Lenient (default): text outside the accepted layout, or an impossible date
    or time such as 2026-02-30 or 24:00, gives null. Strict: the same text fails
    the job with a cast error, as Spark's ANSI mode does.
    """
    text = _col(c)
    parsed = F.when(text.rlike(RIDE_TIME_PATTERN), text.try_cast("timestamp"))
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(F.lit("unparseable ride time: "), text)).cast("timestamp")
    return F.when(text.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def parse_instant(c: Column | str) -> Column:
    """ISO text with a UTC offset (``2026-02-23T02:00:35.000+02:00``) to the instant it names.

    Text that is not a valid date-time gives null.
    """
    return _col(c).try_cast("timestamp")


def format_iso(c: Column | str) -> Column:
    """Timestamp to producer text: ``2026-03-04T05:06:07.120000``, or
    ``2026-03-04T05:06:07`` when the fraction is zero. Null stays null.
    """
    ts = _col(c)
    full = F.date_format(ts, ISO_MICROS_FORMAT)
    return F.when(F.endswith(full, F.lit(".000000")), F.substring(full, 1, 19)).otherwise(full)


def month_start(c: Column | str) -> Column:
    """First day of the timestamp's month (in the session zone, UTC for ride jobs)."""
    return F.trunc(F.to_date(_col(c)), "month")
