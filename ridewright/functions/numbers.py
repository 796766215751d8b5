"""Rounding and fare arithmetic as the ride producer does it.

The producer rounds with Python's ``round``: to the nearest multiple of 10^-n,
judged on the exact binary value of the double, with exact ties to the even
digit. Spark's ``round`` and ``bround`` first turn the double into a decimal
from its shortest text, which disagrees on values such as 2.625 (stored as
2.62499999...). ``format_number`` rounds the exact binary value half-even, so it
is used here, with its grouping commas removed before casting back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed rates the producer prices every ride with, whatever its vehicle type.
BASE_FARE = 2.50
PER_MILE = 1.75
PER_MINUTE = 0.35


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, ties to even."""
    text = F.format_number(_col(c).cast("double"), places)
    return F.regexp_replace(text, ",", "").cast("double")


def to_cents(c: Column | str) -> Column:
    """A money amount with at most two decimals as whole cents (exact in a long)."""
    return F.round(_col(c) * 100).cast("long")


def cents_to_amount(c: Column | str) -> Column:
    """Whole cents back to a money amount."""
    return (_col(c) / 100.0).cast("double")


def exact_money_sum(c: Column | str) -> Column:
    """Sum of two-decimal amounts, added as whole cents so that the total is exact
    and independent of the order partial sums are combined in. Null when all
    values are null.
    """
    return cents_to_amount(F.sum(to_cents(c)))


def fare_columns(
    distance_miles: Column | str = "distance_miles",
    duration_minutes: Column | str = "duration_minutes",
    surge_multiplier: Column | str = "surge_multiplier",
    tip_amount: Column | str = "tip_amount",
    base: Column | str | float = BASE_FARE,
    per_mile: Column | str | float = PER_MILE,
    per_minute: Column | str | float = PER_MINUTE,
) -> dict[str, Column]:
    """Distance fare, time fare, surged subtotal and total, each rounded at its step.

    distance_fare = r(miles * per_mile); time_fare = r(minutes * per_minute);
    subtotal = r((distance_fare + time_fare + base) * surge), added in that order;
    total_fare = r(subtotal + tip). Rates are constants or columns.
    """
    distance_fare = round_half_even(_col(distance_miles) * _col(per_mile))
    time_fare = round_half_even(_col(duration_minutes) * _col(per_minute))
    subtotal = round_half_even((distance_fare + time_fare + _col(base)) * _col(surge_multiplier))
    total_fare = round_half_even(subtotal + _col(tip_amount))
    return {
        "distance_fare": distance_fare,
        "time_fare": time_fare,
        "subtotal": subtotal,
        "total_fare": total_fare,
    }
