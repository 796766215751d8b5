"""Targets of upserts, stored as what each micro-batch contributed.

A merge that rewrites its target writes the whole table for every batch. Here a batch stores only its
own winning rows, one per key, in a folder of its own, and never reads what is stored; whoever reads
the target picks the winner among all batches. As rows win by a total order, the result is the same
for any batching, order or replay. ``compact`` merges what has piled up into one folder, so that
readers have less to do; run it every so many batches.

Only folders whose write finished (Spark's ``_SUCCESS`` marker) count. What a failure leaves behind is
ignored, and the replayed batch writes anew.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridewright.sources.landing import write_completed

_FOLDER = re.compile(r"/((?:batch|compacted)=(\d+)/attempt=[0-9a-f]+)/")


@dataclass
class UpsertTarget:
    """A keyed table at ``path``.

    ``changes`` turns a micro-batch into rows to merge, ``winners`` reduces such rows to one per key
    and keeps their columns, and ``public`` makes the table's rows of the winners.
    """

    spark: SparkSession
    path: str
    changes: Callable[[DataFrame], DataFrame]
    winners: Callable[[DataFrame], DataFrame]
    public: Callable[[DataFrame], DataFrame]
    _finished: dict[str, dict[int, str]] | None = field(default=None, repr=False)

    def _folders(self) -> dict[str, dict[int, str]]:
        """Finished folders by kind and batch id, listed from storage once, then kept up to date by own writes."""
        if self._finished is None:
            self._finished = {"batch": {}, "compacted": {}}
            try:
                files = self.spark.read.option("recursiveFileLookup", "true").parquet(self.path).inputFiles()
            except AnalysisException:
                files = []
            for folder, batch_id in sorted({m.groups() for m in map(_FOLDER.search, files) if m}):
                known = self._finished[folder.split("=")[0]]
                if int(batch_id) not in known and write_completed(self.spark, f"{self.path}/{folder}"):
                    known[int(batch_id)] = folder
        return self._finished

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{kind}={batch_id}/attempt={uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self._folders()[kind][batch_id] = folder

    def batches(self) -> list[int]:
        """Ids of the batches applied."""
        return sorted(self._folders()["batch"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's winners; one that is stored already (replayed after a restart) is skipped."""
        if batch_id not in self._folders()["batch"]:
            self._write(self.winners(self.changes(batch)), "batch", batch_id)

    __call__ = apply  # as a ``foreachBatch`` function

    def stored(self) -> DataFrame | None:
        """All rows that may still win: the newest compaction and the batches after it."""
        folders = self._folders()
        last = max(folders["compacted"], default=-1)
        wanted = [folder for batch_id, folder in folders["batch"].items() if batch_id > last]
        wanted += [folders["compacted"][last]] if last >= 0 else []
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in wanted)) if wanted else None

    def current(self) -> DataFrame | None:
        """The table's rows; None before the first batch."""
        stored = self.stored()
        return None if stored is None else self.public(self.winners(stored))

    def compact(self) -> None:
        """Merge all batches so far into one folder. Older ones stay, as readers may still use them."""
        if self.batches():
            self._write(self.winners(self.stored()), "compacted", self.batches()[-1])
