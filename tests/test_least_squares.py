"""Tests for building the normal equations of IDs with many ratings."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import GroupBlock
from tasteloom.kernels.least_squares import equation_terms


def test_large_group_is_aggregated_without_copying_vectors():
    design_matrix = np.random.default_rng(1).random((100_000, 21))
    groups = GroupBlock(
        pa.record_batch({"rating": design_matrix[:, -1]}), np.array([0])
    )
    tracemalloc.start()
    [terms] = equation_terms(groups, design_matrix[:, :-1])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < design_matrix.nbytes / 4
    np.testing.assert_allclose(
        terms, [100_000, *(design_matrix.T @ design_matrix)[np.triu_indices(21)]]
    )
