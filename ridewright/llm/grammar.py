"""Re-Pair grammars over many short sequences: frequent pairs of neighbours become one symbol.

Every round counts the pairs of all sequences as they are after the rounds before, and replaces the
most frequent ones at once. Sequences lie end to end in one array, with a 0 after each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
RULES_PER_ROUND = 512


class Grammar:
    """Rules by round; ``pairs[i]`` is what the symbol ``first + i`` stands for."""

    def __init__(self, first: int):
        self.first, self.pairs, self.rounds = first, [], []

    def add(self, pairs: list[tuple[int, int]]) -> None:
        codes = np.array([a << 32 | b for a, b in pairs], np.int64)
        symbols = self.first + len(self.pairs) + np.arange(len(pairs))
        order = np.argsort(codes)
        self.rounds.append((codes[order], symbols[order]))
        self.pairs += pairs

    def compress(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.int64)
        for codes, names in self.rounds:
            found = symbols[:-1] << 32 | symbols[1:]
            rule = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
            at = np.flatnonzero(codes[rule] == found)
            # Of pairs that overlap, every second one is replaced, from the left.
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            run = np.repeat(starts, np.diff(starts, append=len(at)))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = names[rule[at]]
            symbols = np.delete(symbols, at + 1)
        return symbols


def _count(batches: Iterator[pa.RecordBatch], read: Callable, grammar: Grammar) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = grammar.compress(read(batch))
        inside = (symbols[:-1] > 0) & (symbols[1:] > 0)
        pairs, counts = np.unique((symbols[:-1] << 32 | symbols[1:])[inside], return_counts=True)
        yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def learn(sequences: DataFrame, read: Callable[[pa.RecordBatch], np.ndarray], first: int) -> Grammar:
    """The grammar of all ``sequences``; ``read`` turns a batch of them into one array. Symbols below ``first`` are given."""
    grammar = Grammar(first)
    for _ in range(ROUNDS):
        counts = sequences.mapInArrow(lambda batches: _count(batches, read, grammar), "pair long, n long")
        frequent = counts.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES_PER_ROUND)
        pairs = [(row.pair >> 32, row.pair & 0xFFFFFFFF) for row in frequent.collect()]
        if not pairs:
            break
        grammar.add(pairs)
    return grammar
