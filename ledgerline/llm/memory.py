"""Memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release() -> None:
    """Give memory that is no longer used back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, with its unused memory released at the end.

    Spark keeps idle workers for later tasks.  What they hold on to is missing
    to the stages that follow, whose executor counts it beside its heap.
    """
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release()
    return run
