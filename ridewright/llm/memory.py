"""What Python workers do with memory that a finished task no longer needs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

# Only glibc has it; other allocators give memory back by themselves.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def given_back(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Give the memory that ``work`` freed back to the system when it ends.

    Spark keeps its Python workers from stage to stage. Allocators hold on to what was freed, so a worker
    would stay as large as the largest task it ever ran.
    """

    @wraps(work)
    def task(*args, **named) -> Iterator[pa.RecordBatch]:
        yield from work(*args, **named)
        give_back()

    return task
