"""Shuffle of (64-bit hash, owner) entries as packed columns.

One Spark row per entry would cost far more than the 12 bytes it carries, so a
task gathers the entries of many documents and writes one row per bucket, whose
two binary columns hold all hashes and all owners that fall into it. Grouping by
``bucket`` then brings equal hashes together, and numpy compares them.

Within its bucket a hash keeps its upper 32 bits, which is enough to count equal ones from above.
Where one chance match would tie unrelated owners, ``whole`` keeps all 64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SCHEMA = "bucket int, hashes binary, owners binary"
FLUSH_ENTRIES = 500_000
BUCKETS_PER_PARTITION = 4


def bucket_count(spark: SparkSession) -> int:
    """Buckets follow the session's shuffle partitions, which are set to suit the input's size."""
    return min(65_536, BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))


def _rows(hashes: np.ndarray, owners: np.ndarray, buckets: int, whole: bool) -> pa.RecordBatch:
    if whole:
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]
        hashes, owners = hashes[new], owners[new]
    target = ((hashes >> np.uint64(8)) % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(target, kind="stable")
    content = (hashes if whole else (hashes >> np.uint64(32)).astype(np.uint32))[order]
    owners = owners[order]
    used, first = np.unique(target[order], return_index=True)
    limits = [*first.tolist(), len(order)]
    return pa.record_batch(
        [
            pa.array(used.astype(np.int32)),
            pa.array([content[a:b].tobytes() for a, b in zip(limits, limits[1:])], pa.binary()),
            pa.array([owners[a:b].tobytes() for a, b in zip(limits, limits[1:])], pa.binary()),
        ],
        ["bucket", "hashes", "owners"],
    )


def pack(entries: Iterable[tuple[np.ndarray, int]], buckets: int, whole: bool = False) -> Iterator[pa.RecordBatch]:
    """Turn (hashes, owner) pairs into bucket rows; repeated entries of one owner are sent once.

    With ``whole``, an owner may come with other hashes each time, and all of them are sent.
    """
    hashes: list[np.ndarray] = []
    owners: list[int] = []
    waiting = 0

    def flush() -> pa.RecordBatch:
        named = np.repeat(np.array(owners, np.int64), [len(x) for x in hashes])
        return _rows(np.concatenate(hashes), named, buckets, whole)

    seen: set[int] = set()
    for values, owner in entries:
        if not len(values) or (owner in seen and not whole):
            continue
        seen.add(owner)
        hashes.append(values)
        owners.append(owner)
        waiting += len(values)
        if waiting >= FLUSH_ENTRIES:
            yield flush()
            hashes, owners, waiting = [], [], 0
            seen.clear()
    if hashes:
        yield flush()


def unpack(group: pa.Table, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct entries of one bucket sorted by hash, and where each run of equal hashes starts."""
    hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint64 if whole else np.uint32)
    owners = np.frombuffer(b"".join(group["owners"].to_pylist()), np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, owners, np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
