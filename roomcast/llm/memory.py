"""Memory of the Python workers that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa

LARGE = 16 << 20  # bytes of an array that goes back to the system by itself
SPARE = 32 << 20  # bytes of smaller ones kept for the next
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3  # names of the settings in the C library


def free_at_once() -> None:
    """From now on give large arrays back to the system when they are freed.

    By default the C library and Arrow keep much of it, and an idle worker then
    takes it from the executor's other tasks. Does nothing where the C library has
    no such setting.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        library.mallopt(_MMAP_THRESHOLD, LARGE)
        library.mallopt(_TRIM_THRESHOLD, SPARE)
        pa.set_memory_pool(pa.system_memory_pool())
