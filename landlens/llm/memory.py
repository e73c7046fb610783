"""Memory of Python workers, which live on after a task and serve the next operator."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa

_KEPT: list = []


def kept_by_worker(build: Callable) -> Callable:
    """Keep what ``build`` returned last for later tasks of a worker, until another operator needs the memory."""
    _KEPT.append(lru_cache(maxsize=1)(build))
    return _KEPT[-1]


def release_memory() -> None:
    """Drop what this worker keeps for other operators and give all free memory back to the system.

    Operators call this before they build something large.
    """
    for kept in _KEPT:
        kept.cache_clear()
    release_free_memory()


def release_free_memory() -> None:
    """Give all free memory of this worker back to the system; what it keeps for later tasks stays."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], keep: bool = False) -> Callable:
    """``run`` for ``mapInArrow``, with the worker's free memory given back to the system before and after it.

    Idle workers otherwise hold what their last task used, while Spark itself needs the memory for the next step.
    With ``keep``, what ``run`` built for later tasks stays.
    """
    release = release_free_memory if keep else release_memory

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        yield from run(batches)
        release()

    return task
