"""Cheapest repairs of a conversation as min-plus matrices over what its turns so far look like.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. State 0: nothing yet; 1: after the system turn; 2: after a user; 3: after an
assistant. The entry [p][q] of a matrix is the cheapest way from p to q over a stretch of turns: its
cost and its edits, one letter each (Keep, Rerole, Delete, Insert). Equal costs go to the edits that
come first in ASCII. Edits are ropes: strings, or (length, left, right), so matrices share them.
"""

from __future__ import annotations

SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, REROLE, INSERT, STAYS_TRUNCATED = 4, 3, 3, 3
# The state after a user's or assistant's turn is added, whichever is due.
DUE = {0: 2, 1: 2, 2: 3, 3: 2}
# What is missing at the end.
AT_END = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]

Rope = str | tuple
Way = tuple[int, Rope] | None


def length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def join(left: Rope, right: Rope) -> Rope:
    return (length(left) + length(right), left, right) if left and right else left or right


def letters(rope: Rope) -> str:
    found, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            waiting += (part[2], part[1])
    return "".join(found)


def is_before(left: Rope, right: Rope) -> bool:
    """Whether ``left`` comes first in ASCII; parts that both ropes share are skipped."""
    a, b = [left], [right]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            common = min(len(x), len(y))
            if x[:common] != y[:common]:
                return x < y
            a += [x[common:]] if x[common:] else []
            b += [y[common:]] if y[common:] else []
        elif isinstance(y, str) or (not isinstance(x, str) and x[0] >= y[0]):
            a += (x[2], x[1])
            b.append(y)
        else:
            a.append(x)
            b += (y[2], y[1])
    return bool(b)


def cheaper(old: Way, cost: int, edits: Rope) -> Way:
    if old is None or cost < old[0] or (cost == old[0] and is_before(edits, old[1])):
        return cost, edits
    return old


def turn_matrix(role: int, fault: int) -> list[list[Way]]:
    """Every way to treat one turn, after inserting up to two."""
    ways: list[list[Way]] = [[None] * 4 for _ in range(4)]
    stays = STAYS_TRUNCATED if fault == TRUNCATED else 0
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):
            ways[start][state] = cheaper(ways[start][state], cost + DELETE, edits + "D")
            if fault in (FINE, TRUNCATED):
                after = DUE[state]
                ways[start][after] = cheaper(ways[start][after], cost + REROLE + stays, edits + "R")
                if role == (ASSISTANT if after == 3 else USER):
                    ways[start][after] = cheaper(ways[start][after], cost + stays, edits + "K")
                if role == SYSTEM and state == 0:
                    ways[start][1] = cheaper(ways[start][1], cost + stays, edits + "K")
            state, cost, edits = DUE[state], cost + INSERT, edits + "I"
    return ways


def follow(first: list[Way], then: list[Way]) -> Way:
    """The cheapest way over two stretches; both lists go by the state between them."""
    best = None
    for way, rest in zip(first, then):
        if way and rest and (best is None or way[0] + rest[0] <= best[0]):
            best = cheaper(best, way[0] + rest[0], join(way[1], rest[1]))
    return best


def product(left: list[list[Way]], right: list[list[Way]]) -> list[list[Way]]:
    columns = list(zip(*right))
    return [[follow(row, column) for column in columns] for row in left]


def cheapest(matrices: list[list[list[Way]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation, given the matrices of its stretches in order."""
    rest = AT_END
    for matrix in reversed(matrices):
        rest = [follow(row, rest) for row in matrix]
    return rest[0][0], letters(rest[0][1])
