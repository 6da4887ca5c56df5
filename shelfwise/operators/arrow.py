"""Convert vectors between Arrow columns and NumPy matrices within tasks."""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Column = pa.Array | pa.ChunkedArray


def to_matrix(vectors: Column, dtype: DTypeLike = np.float64) -> np.ndarray:
    """Stack a non-empty column of equal-length vectors (lists or packed bytes) as matrix rows."""
    if pa.types.is_nested(vectors.type):
        values = np.asarray(pc.list_flatten(vectors), dtype)
    else:
        chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
        values = np.frombuffer(
            b"".join(map(_values_buffer, filter(len, chunks))), dtype
        )
    return values.reshape(len(vectors), -1)


def _values_buffer(packed: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of a binary array's contiguous values."""
    _, offsets, data = packed.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    bounds = np.frombuffer(offsets, offset_type, packed.offset + len(packed) + 1)
    return data[int(bounds[packed.offset]) : int(bounds[-1])]


def release_memory() -> None:
    """Return freed memory to the OS. Arrow's memory pool and glibc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list array with the given list ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_packed(arrays: np.ndarray) -> pa.BinaryArray:
    """Pack each subarray along the first axis into one binary value.

    Spark converts and stores lists element by element, but copies binary values in bulk.
    """
    buffer = pa.py_buffer(np.ascontiguousarray(arrays))
    packed = pa.Array.from_buffers(
        pa.binary(arrays[0].nbytes), len(arrays), [None, buffer]
    )
    return packed.cast(pa.binary())
