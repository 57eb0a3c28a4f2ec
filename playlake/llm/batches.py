"""Shared executor-side helpers for runs in sorted arrays, size-bounded batching and memory cleanup."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tidy(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a task to release freed memory to the OS before and after it runs.

    Workers are reused across tasks, and the Arrow and NumPy allocators each retain freed memory. Without this, a
    worker that runs several operators holds the sum of their peak memory usage instead of the maximum.
    """

    @wraps(task)
    def wrapper(batches: Batches, **kwargs) -> Batches:
        _release_freed_memory()
        yield from task(batches, **kwargs)
        _release_freed_memory()

    return wrapper


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective, so it introduces no collisions."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    boundaries = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + count)` into flat arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is below `limit`."""
    return run_slices((np.cumsum(sizes) - sizes) // limit)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value. Values must not be null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def binary_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the value offsets; the last offset marks the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_binary(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap `data` as a binary array of consecutive values with the given sizes, without copying."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def rebatch_by_group(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the numeric key `column`."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
