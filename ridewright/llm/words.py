"""Words and word windows of whole text columns as 64-bit hashes, computed with numpy per Arrow batch.

A word is a run of UTF-8 bytes other than ASCII white space (space and the five
controls from tab to carriage return). Work is done per chunk of at most
``CHUNK_BYTES`` of text (one longer document is a chunk of its own), so memory
does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_SEED = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII other than letters and digits: as separators, they leave words without punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
# An odd base has an inverse modulo 2**64, which moves a word's sum back to position 0.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offsets of the rows, bytes) for runs of rows; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, bounds[first : last + 1] - bounds[first], content[bounds[first] : bounds[last]]
        first = last


def word_spans(
    bounds: np.ndarray, content: np.ndarray, separators: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (plus the total)."""
    inside = ~separators[content]
    cut = np.zeros(len(content) + 1, bool)
    cut[bounds] = True
    before = np.empty(len(content), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty(len(content), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """One 64-bit hash per word; ``lower`` ignores the case of A-Z."""
    values = _BYTE_VALUES[_LOWER[content] if lower else content]
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(content))[: len(content)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(content) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; empty when there are fewer words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total + words[k : len(words) - size + 1 + k]) * np.uint64(_BASE)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word shingles, ignoring the case of A-Z.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    for _, bounds, content in text_chunks(texts):
        starts, ends, first = word_spans(bounds, content)
        words = word_hashes(content, starts, ends, lower=True)
        windows = window_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
