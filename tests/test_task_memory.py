"""Tests for the memory a task allocates in addition to its input rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfwise.operators import tiles
from shelfwise.operators.arrow import to_matrix, to_packed, to_vectors

VECTORS = np.random.default_rng(0).normal(size=(60_000, 50))


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packed_vectors_are_copied_only_once():
    packed = to_packed(VECTORS)
    chunks = pa.chunked_array([packed[:7], packed[7:7], packed[7:]])
    matrix, peak_bytes = measure_peak_memory(lambda: to_matrix(chunks))
    assert np.array_equal(matrix, VECTORS)
    assert np.array_equal(to_matrix(packed.cast(pa.large_binary())[3:9]), VECTORS[3:9])
    assert peak_bytes < 1.1 * VECTORS.nbytes


def test_vector_block_stores_single_copy_of_vectors():
    table = pa.table({"id": -np.arange(len(VECTORS)), "features": to_vectors(VECTORS)})
    block, peak_bytes = measure_peak_memory(lambda: tiles.VectorBlock(table))
    assert np.array_equal(block.matrix, VECTORS[::-1])
    assert peak_bytes + block.rows.nbytes < 1.3 * VECTORS.nbytes
