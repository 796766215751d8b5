"""Wide tables from a declarative join spec.

A spec is an ordered list of entries. The first is the base table; each later
entry is left-joined to what came before on its condition. The select lists
are concatenated in spec order, and the optional per-entry predicates are
ANDed and applied after all joins, a null predicate counting as false. Entries
refer to each other by alias, so conditions and predicates are plain SQL
expressions over ``alias.column``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SpecEntry:
    """One table of a join spec.

    ``select`` holds SQL expressions (``"city.city AS pickup_city"``); ``on`` is
    the join condition (None for the base entry); ``where`` an optional predicate.
    """

    table: DataFrame
    alias: str
    select: list[str] = field(default_factory=list)
    on: str | None = None
    where: str | None = None


def denormalize(spec: list[SpecEntry]) -> DataFrame:
    """Left-join the spec's entries in order, filter by all predicates, project the select lists."""
    if not spec:
        raise ValueError("a join spec needs at least its base entry")
    base, *rest = spec
    if base.on is not None:
        raise ValueError("the base entry of a join spec has no join condition")
    wide = base.table.alias(base.alias)
    for entry in rest:
        if not entry.on:
            raise ValueError(f"spec entry {entry.alias!r} needs a join condition")
        wide = wide.join(entry.table.alias(entry.alias), F.expr(entry.on), "left")
    predicates = [f"({e.where})" for e in spec if e.where and e.where.strip()]
    if predicates:
        wide = wide.where(F.expr(" AND ".join(predicates)))
    return wide.selectExpr(*[s for e in spec for s in e.select])
