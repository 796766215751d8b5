"""Canonical length-limited Huffman codes for token ids, encoded and decoded with numpy.

Ids of a block are one string of bits. Every ``CHECKPOINT_IDS`` ids its bit offset is noted, and
decoding goes on from all checkpoints at once, one id of each per step, by a table that maps the next
``limit`` bits to an id and its length.
"""

from __future__ import annotations

import numpy as np

LIMIT = 20
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of each id with none above ``limit``, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit into codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = counts[used].astype(np.int64)
    level, single = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        merged = np.r_[leaves, level[0:even:2] + level[1:even:2]]
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        single.append(order < len(leaves))
    needed = 2 * len(leaves) - 2
    for flags in reversed(single):
        leaf = int(flags[:needed].sum())
        lengths[used[:leaf]] += 1
        needed = 2 * (needed - leaf)
    return lengths


class Code:
    """The canonical code that follows from the lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT):
        self.limit, self.lengths = limit, lengths.astype(np.uint64)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        room = np.left_shift(1, limit - lengths[order].astype(np.int64))
        codes = np.zeros(len(lengths), np.uint64)
        codes[order] = (np.cumsum(room) - room) >> (limit - lengths[order].astype(np.int64))
        self.codes = codes
        # Only a code with a single id leaves part of the table unused.
        self.ids = np.zeros(1 << limit, np.uint32)
        self.ids[: room.sum()] = np.repeat(order, room)
        self.steps = self.lengths[self.ids].astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and the bit offset of every checkpoint."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        word = (at >> np.uint64(5)).astype(np.int64)
        value = self.codes[ids] << (np.uint64(64) - lengths - (at & np.uint64(31)))
        size = int(ends[-1]) // 32 + 2 if len(ids) else 0
        # Codes share no bit, so sums are unions, and below 2**53 they are exact.
        words = np.bincount(word, value >> np.uint64(32), size) + np.bincount(word + 1, value & np.uint64(0xFFFFFFFF), size)
        return words.astype(">u4").tobytes(), at[::CHECKPOINT_IDS].astype(np.int64)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        words = np.r_[np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(2, np.uint64)]
        at, found = checkpoints.astype(np.int64), np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
        mask = np.uint64((1 << self.limit) - 1)
        for step in range(min(CHECKPOINT_IDS, count)):
            word = np.minimum(at >> 5, len(words) - 2)  # the last checkpoint may run past the end
            window = (words[word] << np.uint64(32)) | words[word + 1]
            window = (window >> (64 - self.limit - (at & 31)).astype(np.uint64)) & mask
            found[step] = self.ids[window]
            at = at + self.steps[window]
        return found.T.reshape(-1)[:count]
