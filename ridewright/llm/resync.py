"""Overlapping chunks of huge texts, and the places where their tokenisations meet again.

A huge text is one row, but its tokens need not be the work of one task. It is cut into chunks that
overlap; each is tokenised on its own, in whatever task. A chunk starts in the middle of a token, so
its first tokens may be wrong, but from the first boundary that it shares with the chunk before it,
both agree for good. Texts with an overlap that holds no common boundary are cut anew into chunks
and overlaps four times as long, until they align or fit into one chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.storage import kept

# Characters. Texts up to one chunk are tokenised whole.
CHUNK = 65_536
OVERLAP = 2_048
WIDEN = 4

# Text of a chunk -> start of every token, and which of those starts the tokens before the chunk or
# after it cannot change.
Boundaries = Callable[[str], tuple[np.ndarray, np.ndarray]]


def is_huge(chunk: int = CHUNK):
    """Condition on ``text``; false for null."""
    # A text has no more characters than bytes, and only bytes are known without reading it.
    return F.coalesce((F.octet_length("text") > chunk) & (F.length("text") > chunk), F.lit(False))


def align(starts: list[int], stable: list[np.ndarray]) -> list[int] | None:
    """First common stable boundary of each chunk and the next; None when a pair has none."""
    cuts = []
    for left, right, start in zip(stable, stable[1:], starts[1:]):
        common = np.intersect1d(left[left >= start], right)
        if not len(common):
            return None
        cuts.append(int(common[0]))
    return cuts


def _tokenise(batches: Iterator[pa.RecordBatch], boundaries: Boundaries) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [boundaries(text) for text in batch.column("piece").to_pylist()]
        starts = batch.column("start").to_pylist()
        yield pa.record_batch(
            [
                batch.column("row"),
                batch.column("start"),
                pa.array([(tokens + s).astype(np.int64).tobytes() for (tokens, _), s in zip(found, starts)], pa.binary()),
                pa.array([(stable + s).astype(np.int64).tobytes() for (_, stable), s in zip(found, starts)], pa.binary()),
            ],
            ["row", "start", "tokens", "stable"],
        )


def _splice(group: pa.Table) -> pa.Table:
    group = group.sort_by("start")
    tokens, stable = (
        [np.frombuffer(x.as_buffer(), np.int64) for x in group[name]] for name in ("tokens", "stable")
    )
    cuts = align(group["start"].to_pylist(), stable)
    count = None
    if cuts is not None:
        limits = [0, *cuts, np.iinfo(np.int64).max]
        count = sum(int(((t >= a) & (t < b)).sum()) for t, a, b in zip(tokens, limits, limits[1:]))
    return pa.table(
        {"row": group["row"][:1], "cuts": pa.array([cuts], pa.list_(pa.int64())), "n_tokens": pa.array([count], pa.int64())}
    )


def splice(huge: DataFrame, boundaries: Boundaries, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(row, cuts, n_tokens) for every row of ``huge`` (row, text): where to cut, and tokens in all."""
    done = None
    while True:
        pieces = (
            huge.select("row", "text", F.explode(F.expr(f"sequence(0, length(text) - 1, {chunk})")).alias("start"))
            .select("row", F.col("start").cast("long").alias("start"), F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("piece"))
            .repartition("row", "start")
        )
        spliced = kept(
            pieces.mapInArrow(lambda batches: _tokenise(batches, boundaries), "row long, start long, tokens binary, stable binary")
            .groupBy("row")
            .applyInArrow(_splice, "row long, cuts array<long>, n_tokens long")
        )
        aligned = spliced.where("cuts is not null")
        done = aligned if done is None else done.union(aligned)
        failed = spliced.where("cuts is null").select("row")
        if failed.isEmpty():
            return done
        huge, chunk, overlap = huge.join(failed, "row", "left_semi"), chunk * WIDEN, overlap * WIDEN
