"""Text clean-up the producer applies to ride fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case, the whole text as one word.

    ``ember ROSE`` gives ``Ember rose``; Spark's ``initcap`` would give
    ``Ember Rose``. Empty stays empty, null stays null.
    """
    text = _col(c)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 2147483647)))


def one_line(c: Column | str) -> Column:
    """Replace each line feed with a comma and a space; nothing else changes."""
    return F.replace(_col(c), F.lit("\n"), F.lit(", "))
