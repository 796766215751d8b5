"""Cutting stock by column generation: few bins of one size for items counted by size."""

from __future__ import annotations

import numpy as np

# A new pattern must be worth so much more than one bin; the bins used are within this share of the fewest.
GAIN = 1e-4
# Any solution is a valid one, so the search may stop early.
MAX_STEPS = 2_000


def best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each size 1, 2, ... that fit into ``capacity`` and are worth most: an unbounded knapsack."""
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = worth[room - 1 :: -1] + prices[:room]  # after an item of size 1, 2, ..., room
        size = int(options.argmax())
        if options[size] > worth[room - 1]:
            worth[room], last[room] = options[size], size + 1
        else:
            worth[room] = worth[room - 1]
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return pattern


def relaxed(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, in fractions, for the fewest bins.

    A simplex whose next column comes from ``best_pattern`` at the current dual prices.
    """
    used = np.flatnonzero(counts)
    # Slightly different counts, so that no step is one of length zero.
    wanted = counts[used] + 1e-3 * np.arange(1, len(used) + 1) / len(used)
    basis = np.diag(capacity // (used + 1)).astype(float)
    amounts = wanted / basis.diagonal()
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(MAX_STEPS):
        duals = np.full(capacity, -1.0)
        duals[used] = inverse.sum(axis=0)
        column = best_pattern(duals, capacity)[used].astype(float)
        if duals[used] @ column <= 1 + GAIN:
            break
        direction = inverse @ column
        if not direction.max() > 1e-9:
            break
        shares = np.full(len(used), np.inf)
        np.divide(amounts, direction, out=shares, where=direction > 1e-9)
        leaving = int(shares.argmin())
        basis[:, leaving] = column
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
        amounts = np.maximum(inverse @ wanted, 0)
    patterns = np.zeros((capacity, len(used)), np.int64)
    patterns[used] = basis.round()
    return patterns, amounts


def patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many bins follow each, so that every item has a place.

    ``counts[i]`` items have size i + 1. The relaxed solution is rounded down; what it leaves out fills
    further bins, largest items first.
    """
    left, chosen = counts.astype(np.int64).copy(), []
    if not left.any():
        return chosen
    for pattern, amount in zip(*(x.T for x in relaxed(counts, capacity))):
        sizes = pattern > 0
        times = min(int(amount + 1e-6), int((left[sizes] // pattern[sizes]).min()))
        if times:
            chosen.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for size in np.flatnonzero(left)[::-1] + 1:
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        sizes = pattern > 0
        times = int((left[sizes] // pattern[sizes]).min())
        chosen.append((pattern, times))
        left -= times * pattern
    return chosen
