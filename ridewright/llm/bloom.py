"""Bloom filters over 64-bit hashes: broadcast, they keep rows out of a shuffle that has nothing for them.

A filter never misses a key. It lets about one other key in 400 pass, so what follows has to be exact.
Its blocks are filled in parallel; only the finished bits, two bytes per key, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.words import mix

BLOCK_BITS = 1 << 19
BLOCK_KEYS = BLOCK_BITS // 16
# 64 MB of bits. More keys than fit let more others pass, but are all found.
MOST_BLOCKS = 1_024
PROBES = 4


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    """The bits of its block that each key sets."""
    first = mix(keys.view(np.uint64))
    step = first >> np.uint64(32) | np.uint64(1)
    return [(first + np.uint64(i) * step) & np.uint64(BLOCK_BITS - 1) for i in range(PROBES)]


def _fill(group: pa.Table) -> pa.Table:
    bits = np.zeros(BLOCK_BITS, bool)
    for slots in _slots(group["key"].to_numpy()):
        bits[slots] = True
    return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def bloom_filter(keys: DataFrame) -> Broadcast:
    """A filter for the hashes in the only column of ``keys``, which is stored and has each hash once."""
    blocks = min(max(-(-keys.count() // BLOCK_KEYS), 1), MOST_BLOCKS)
    keyed = keys.toDF("key").withColumn("block", F.pmod("key", F.lit(blocks).cast("long")))
    bits = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for row in keyed.groupBy("block").applyInArrow(_fill, "block long, bits binary").toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may be in the filter; false means that they aren't."""
    block, found = keys.view(np.int64) % len(bits), np.ones(len(keys), bool)
    for slots in _slots(keys):
        found &= (bits[block, slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found
