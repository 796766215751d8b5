"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take turns,
each claiming its most preferred free slot, until the table is full: shares are equal to within one
slot, and adding or removing a shard moves few other documents. A document's hash names its slot, so
placing it is one look into a small table that every executor holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime, far larger than the number of shards.
SLOTS = 65_537
FILES_PER_SHARD = 8


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that holds each slot; ``slots`` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    skip = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with two more columns, ``slot`` and ``shard`` (which replace columns of those names).

    The slot follows from doc_id, or from the text where there is no doc_id, so such rows spread too.
    """
    rows = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(rows, "slot long, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(F.col("doc_id").cast("long")))
    placed = docs.drop("shard").withColumn("slot", F.pmod(key, F.lit(slots)))
    return placed.join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, shards: Sequence[str], folder: str, files: int = FILES_PER_SHARD) -> None:
    """Write ``docs`` to ``folder``, one subfolder per shard, each in up to ``files`` files."""
    placed = place(docs, shards)
    parts = placed.repartition(len(shards) * files, "shard", F.col("slot") % files)
    parts.drop("slot").write.partitionBy("shard").parquet(folder)
