"""Repairs equal a shortest-path search over all edits; conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from ridewright.llm import turn_repair

WHITE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of [(turn, role, text)] in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(WHITE)
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = sorted({turn for turn, _, _ in rows if turn is not None})
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            counts = (faults.count(kind) for kind in ("blank", "duplicate", "truncated"))
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, due[0], (*out, f"{due}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                cost += 3 if faults[at] else 0
                heapq.heappush(waiting, (cost + 3, audit + "R", at + 1, due[0], (*out, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    heapq.heappush(waiting, (cost, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "What?", "cut off", " \n", "", "Fine. ", "End. \t"]
    conversations = {c: [(t * rng.choice([1, 1, 2]), rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 9))] for c in range(150)}
    conversations[150] = [(t, ("user", "assistant")[t % 2], f"Number {t}.") for t in range(700)]
    conversations[151] = [(t, "user", "Again.") for t in range(300)]
    rows, expected = [], {}
    for name, turns in conversations.items():
        # Of turns with one number, only the first stays: their order is not what is tested here.
        turns = sorted({turn: (turn, role, text) for turn, role, text in reversed(turns)}.values())
        rows += [(name, *turn, "extra") for turn in turns]
        expected[name] = plain_repair(turns)
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, symbol string").repartition(5)
    repairs = turn_repair.find_repairs(table)
    found = turn_repair.with_digests(table, repairs).collect()
    assert {row.conv_id: tuple(row)[1:] for row in found} == expected

    repaired = turn_repair.repaired_turns(table, repairs).orderBy("conv_id", "turn").collect()
    for name in (0, 7, 150, 151):
        lines = "\n".join(f"{row.role}:{row.text}" for row in repaired if row.conv_id == name)
        assert hashlib.sha256(lines.encode()).hexdigest() == expected[name][-1]
    assert turn_repair.find_repairs(turn_repair.repaired_turns(table, repairs)).where("illegal > 0").isEmpty()


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, "user", "Hello."), (None, None, "user", "Hello."), (None, 4, "assistant", "Bye."), (1, 0, None, "x."), (1, 1, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: (row.gaps, row.duplicate, row.blank, row.audit) for row in turn_repair.find_repairs(table).collect()}
    assert found == {None: (0, 1, 0, "KDK"), 1: (0, 0, 1, "DD")}
    assert turn_repair.with_digests(table.limit(0), turn_repair.find_repairs(table.limit(0))).collect() == []
