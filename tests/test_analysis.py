"""Tests for singular value computation and clustering on degenerate inputs."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pytest

from tasteloom.analysis.segments import cluster_vectors
from tasteloom.analysis.spectrum import singular_values
from tasteloom.operators.vector_table import VectorTable
from tests.support import (
    capture_physical_plans,
    make_large_scale_settings,
    make_factors_df,
    to_pandas,
    planted_rating,
    make_ratings_df,
    settings,
)


def make_sparse_matrix_with_outlier(outlier: float) -> np.ndarray:
    rng = np.random.default_rng(8)
    matrix = np.where(
        rng.random((700, 500)) < 0.03, rng.integers(1, 6, (700, 500)), np.nan
    )
    matrix[0, 0] = outlier
    return matrix


MATRICES = {
    "flat spectrum": make_sparse_matrix_with_outlier(outlier=3.0),
    "one huge rating": make_sparse_matrix_with_outlier(outlier=1e5),
    "repeated values": np.where(np.eye(60) > 0, np.arange(60) % 2 * 4 + 1, np.nan),
    "low rank": np.fromfunction(planted_rating, (12, 12)),
    "few items": np.random.default_rng(9).random((20, 3)),
    "equal ratings": np.full((2, 4), 3.0),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_match_numpy(spark, name):
    matrix = MATRICES[name]
    rows = [
        (user, item, matrix[user, item])
        for user, item in np.argwhere(~np.isnan(matrix))
    ]
    actual = to_pandas(singular_values(make_ratings_df(spark, rows)))
    expected = np.linalg.svdvals(np.nan_to_num(matrix - np.nanmean(matrix)))[:10]
    np.testing.assert_allclose(actual.singular_value, expected, rtol=0.01, atol=1e-9)


def test_large_matrix_multiplication_avoids_shuffling_a_vector_per_rating(spark):
    matrix = np.random.default_rng(5).random((50, 40))
    ratings_df = make_ratings_df(
        spark, [(*index, value) for index, value in np.ndenumerate(matrix)]
    )
    get_spectrum = cache(lambda: singular_values(ratings_df))
    with settings(spark, make_large_scale_settings(task_rows=400)):
        assert not re.search(
            r"Exchange\nInput.*rating#.*vector#", capture_physical_plans(get_spectrum)
        )
    expected = np.linalg.svdvals(matrix - matrix.mean())[:10]
    np.testing.assert_allclose(
        to_pandas(get_spectrum()).singular_value, expected, rtol=0.01
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 8, 9])
def test_clusters_are_nonempty_and_duplicate_vectors_share_a_cluster(spark, n_distinct):
    vectors = {
        key: [max(0, n_distinct - 1 - key) * 1e-9, 0.1]
        for key in range(30 * n_distinct)
    }
    [table] = VectorTable.measure(make_factors_df(spark, vectors))
    actual = to_pandas(cluster_vectors(table)).sort_values("id")
    assert list(actual.id) == list(vectors)
    assert list(actual.cluster_id.unique()) == list(range(min(n_distinct, 8)))
    assert actual.cluster_id[actual.id >= n_distinct - 1].nunique() <= 1
