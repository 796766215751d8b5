"""Where operators cut lineage, and how they go back to the texts of a few documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.session import run_dir, shared_dir

# Ids sent to every executor instead of shuffling whole texts, as long as they are this few.
BROADCAST_IDS = 1_000_000
# A group with more than one in so many of all rows is a hot one; so there are fewer hot ones than this.
HOT_GROUPS = 1_000


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it where every executor can read it again after a loss."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``kept``, as Parquet: smaller, and later reads take only the columns they need."""
    folder = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def only(df: DataFrame, ids: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``on`` is among ``ids`` (or isn't, with ``left_anti``; ``inner`` adds the columns of ``ids``).

    By broadcast while the ids are few, else by shuffle.
    """
    ids = kept(ids)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, on, how)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Join stored ``rows`` to their groups: ``groups`` has each ``on`` once, with its ``group_size``.

    Hot groups are broadcast, so no task gathers the rows of one; the others are joined by shuffle.
    """
    hot = F.col("group_size") * HOT_GROUPS > rows.count()
    few = F.broadcast(groups.where(hot))
    others = rows.join(few, on, "left_anti").join(groups.where(~hot), on)
    return rows.join(few, on).unionByName(others)
