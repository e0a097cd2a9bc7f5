"""Hand memory back when a Python function of a query is done.

Spark keeps its Python workers for later tasks, and several of them share an executor.
Allocators keep what was freed, so without this each worker would hold as much as its
largest task ever took, idle or not.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from inspect import isgeneratorfunction

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the system, as far as the platform can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in the GNU C library
        trim(0)


def releasing(work: Callable) -> Callable:
    """``work``, which may yield its results, with :func:`release_memory` at its end."""
    if isgeneratorfunction(work):
        @wraps(work)
        def run(*args):
            try:
                yield from work(*args)
            finally:
                release_memory()
    else:
        @wraps(work)
        def run(*args):
            try:
                return work(*args)
            finally:
                release_memory()
    return run
