"""Finds faults in the structure of conversations and repairs them at the least cost.

Each turn becomes a symbol for its role and fault. A Re-Pair grammar over the symbols of all
conversations gives stretches that recur; the cheapest repairs of each are worked out once, from
those of its halves, and shared by all conversations. Only then are the texts moved, once, and
rewritten in a stream, so that no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewright.llm import grammar, repair_costs
from ridewright.llm.repair_costs import BLANK, DUPLICATE, FINE, TRUNCATED
from ridewright.llm.storage import join_groups, stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = 17  # 1 + 4 * role + fault, and 0 between conversations
REMEMBERED = 100_000
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPORT_COLUMNS = ["conv_id", *(column.split()[0] for column in REPORT.split(", "))]
CHUNK = "conv_id long, part int, low long, high long, n_turns long, symbols binary"
CHUNKS = [("conv_id", pa.int64()), ("part", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("n_turns", pa.int64()), ("symbols", pa.binary())]
REPORTS = [(column, pa.string() if column == "audit" else pa.int64()) for column in REPORT_COLUMNS]
DIGESTS = [*REPORTS, ("repaired_sha256", pa.string())]
TURNS = [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
TURN_ORDER = ["turn", "said"]  # nulls come first


def _symbol() -> Column:
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", F.lit(BLANK)).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return 1 + 4 * role + fault


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols of each conversation in a sorted partition, with its lowest, highest and number of turns."""
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, group in groupby(rows, key=lambda row: row[0]):
        low, high, n_turns, symbols = None, None, 0, bytearray()
        for _, turn, symbol, copies, is_first in group:
            if turn is not None and turn != high:
                low, high, n_turns = turn if low is None else low, turn, n_turns + 1
            fault = (symbol - 1) % 4
            again = symbol if fault == BLANK else symbol - fault + DUPLICATE
            symbols.append(symbol if is_first else again)
            symbols += bytes([again]) * (copies - 1)
        row = {"conv_id": name, "part": part, "low": low, "high": high, "n_turns": n_turns, "symbols": bytes(symbols)}
        yield pa.RecordBatch.from_pylist([row], pa.schema(CHUNKS))


def _join_chunks(chunks: list[dict]) -> tuple[int, bytes]:
    """Missing turn numbers and all symbols of a conversation whose chunks may lie in several partitions."""
    chunks = sorted(chunks, key=lambda chunk: chunk["part"])
    known = [chunk for chunk in chunks if chunk["n_turns"]]
    gaps = 0
    if known:
        shared = sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
        gaps = known[-1]["high"] - known[0]["low"] + 1 - (sum(chunk["n_turns"] for chunk in known) - shared)
    return gaps, b"".join(chunk["symbols"] for chunk in chunks)


def _sequences(batch: pa.RecordBatch) -> np.ndarray:
    joined = b"\0".join(_join_chunks(chunks)[1] for chunks in batch.column("chunks").to_pylist()) + b"\0"
    return np.frombuffer(joined, np.uint8)


def _repair(batches: Iterator[pa.RecordBatch], rules: grammar.Grammar, matrices: list) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, tuple] = {}
    for batch in batches:
        rows = []
        for name, chunks in zip(batch.column("conv_id").to_pylist(), batch.column("chunks").to_pylist()):
            gaps, symbols = _join_chunks(chunks)
            if symbols not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                codes = np.frombuffer(symbols, np.uint8) - 1
                faults, roles = np.bincount(codes % 4, minlength=4).tolist(), codes // 4
                # Legal neighbours: a system's or assistant's turn and a user's, or a user's and an assistant's.
                legal = np.isin(roles[:-1] * 4 + roles[1:], (1, 6, 9))
                cost, audit = repair_costs.cheapest([matrices[s] for s in rules.compress(np.frombuffer(symbols, np.uint8))])
                known[symbols] = (*faults[1:], int((~legal).sum()), cost, audit)
            rows.append((name, gaps, *known[symbols]))
        yield pa.RecordBatch.from_pylist([dict(zip(REPORT_COLUMNS, row)) for row in rows], pa.schema(REPORTS))


def _prepared(turns: DataFrame) -> DataFrame:
    """The columns used, with empty strings for nulls; ``said`` is the same for the same words of a role in a conversation."""
    plain = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    said = F.unhex(F.sha2(F.concat(name, F.lit(":"), F.length("role"), F.lit(":"), "role", "text"), 256))
    return plain.withColumn("said", said)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text, ...).

    Turns go by ``turn``, nulls first; those with the same number by a digest of role and text. Per
    conversation: missing turn numbers (gaps), turns that are blank, repeat an earlier one or end
    without a full stop (truncated), neighbours whose roles don't follow each other (illegal), and the
    repair's cost and edits (audit), as ``repair_costs`` has them. A null role or text is empty; rows
    without a conv_id are one conversation.
    """
    rows = _prepared(turns).select("conv_id", "turn", "said", _symbol().alias("symbol"))
    rows = stored(rows.groupBy("conv_id", "turn", "said", "symbol").agg(F.count("*").alias("copies")), "repair-turns")
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    said = rows.groupBy("said").agg(F.min(place).alias("first_place"), F.count("*").alias("group_size"))
    marked = join_groups(rows, said, ["said"]).select("conv_id", "turn", "said", "symbol", "copies", (place == F.col("first_place")).alias("is_first"))
    order = ["conv_id", *TURN_ORDER]
    spelled = marked.repartitionByRange(*order).sortWithinPartitions(*order).drop("said").mapInArrow(_spell, CHUNK)
    chunks = F.collect_list(F.struct("part", "low", "high", "n_turns", "symbols"))  # one per partition
    conversations = stored(spelled.groupBy("conv_id").agg(chunks.alias("chunks")), "repair-symbols")
    rules = grammar.learn(conversations, _sequences, SYMBOLS)
    matrices = [None] + [repair_costs.turn_matrix(role, fault) for role in range(4) for fault in range(4)]
    for left, right in rules.pairs:
        matrices.append(repair_costs.product(matrices[left], matrices[right]))
    shared = turns.sparkSession.sparkContext.broadcast((rules, matrices))
    return conversations.mapInArrow(lambda batches: _repair(batches, *shared.value), f"conv_id long, {REPORT}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str | None, str | None]]:
    """(report, None, None) at the start of each conversation, then (None, role, text) for every turn of the repaired one."""

    def insert(count: int):
        nonlocal due
        for _ in range(count):
            yield None, due, ""
            due = "assistant" if due == "user" else "user"

    due, audit, at = "user", "", 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["report"] is not None:
                yield from insert(len(audit) - at)
                due, audit, at = "user", row["report"]["audit"], 0
                yield row | row["report"], None, None
                continue
            inserted = len(audit) - at - len(audit[at:].lstrip("I")) if audit[at] == "I" else 0
            yield from insert(inserted)
            edit, at = audit[at + inserted], at + inserted + 1
            if edit == "D":
                continue
            role = row["role"] if edit == "K" else due
            yield None, role, row["text"]
            due = "assistant" if role[0] == "u" else "user"
    yield from insert(len(audit) - at)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, digest, begun = None, None, False
    rows: list[dict] = []

    def finish():
        if report is not None:
            rows.append({c: report[c] for c in REPORT_COLUMNS} | {"repaired_sha256": digest.hexdigest()})

    for start, role, text in _edited(batches):
        if start is not None:
            finish()
            report, digest, begun = start, hashlib.sha256(), False
            if len(rows) >= 1_000:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(DIGESTS))
                rows.clear()
        else:
            digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
            begun = True
    finish()
    yield pa.RecordBatch.from_pylist(rows, pa.schema(DIGESTS))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, position, rows = None, 0, []
    for start, role, text in _edited(batches):
        if start is not None:
            name, position = start["conv_id"], 0
            continue
        rows.append({"conv_id": name, "turn": position, "role": role, "text": text})
        position += 1
        if len(rows) >= 1_000:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(TURNS))
            rows = []
    yield pa.RecordBatch.from_pylist(rows, pa.schema(TURNS))


def _beside(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation in one partition and in order, its report first."""
    report = F.struct(*REPORT_COLUMNS[1:])
    heads = repairs.select("conv_id", report.alias("report"))
    both = _prepared(turns).unionByName(heads, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *TURN_ORDER).drop("said")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after the edits in ``repairs``, the result of ``find_repairs``; turns count from 0."""
    return _beside(turns, repairs).mapInArrow(_turns, "conv_id long, turn long, role string, text string")


def with_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``repairs`` with ``repaired_sha256``, the digest of the repaired turns as lines of ``role:text``."""
    return _beside(turns, repairs).mapInArrow(_digest, f"conv_id long, {REPORT}, repaired_sha256 string")
