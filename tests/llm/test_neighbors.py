"""Test collision-counting LSH against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tasteloom.llm.kernels.collisions import CollisionIndex, LshParams
from tasteloom.llm.neighbors import nearest_neighbors
from tasteloom.session import create_small_df
from tests.brute_force import top_matches
from tests.llm.support import with_clashing_columns
from tests.support import rows_of

DISTRIBUTIONS = {
    "sphere": lambda points, _: points / np.linalg.norm(points, axis=1, keepdims=True),
    "uneven lengths": lambda points, rng: points
    * rng.lognormal(0, 1, (len(points), 1)),
    "clusters": lambda points, rng: points / 5 + rng.choice(points[:30], len(points)),
    "huge": lambda points, _: points * 1e150,
}


def make_embeddings_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_single_shard_has_high_recall_across_distributions(shape):
    rng = np.random.default_rng(3)
    points = DISTRIBUTIONS[shape](rng.normal(size=(6000, 48)), rng)
    index = CollisionIndex(points, LshParams())
    queries = points[:100]
    exact = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    hits = [
        np.isin(ids, exact_ids)
        for (ids, _), exact_ids in zip(index.search(queries, 20), exact)
    ]
    assert np.mean(hits) >= 0.95
    if shape in ("sphere", "clusters"):
        assert index.n_verified < 0.4 * len(queries) * len(points)


def test_multi_shard_search_has_exact_scores_and_high_recall(spark):
    points = dict(enumerate(np.random.default_rng(4).normal(size=(1500, 16))))
    vectors = make_embeddings_df(
        spark, [(key, list(point)) for key, point in points.items()]
    )
    query_df = vectors.filter("vec_id % 5 = 0")
    actual = rows_of(nearest_neighbors(query_df, vectors, 10, shard_numbers=4000))
    queries = {key: point for key, point in points.items() if key % 5 == 0}
    exact = top_matches(queries, points, 10, barred={(key, key) for key in queries})
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    true_scores = [points[query] @ points[match] for query, _, match, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(true_scores)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)


def test_duplicate_vector_ties_are_broken_by_lowest_id(spark):
    embedding = list(np.random.default_rng(5).normal(size=37))
    vectors = make_embeddings_df(spark, [(key, embedding) for key in range(300)])
    neighbors = nearest_neighbors(
        vectors.filter("vec_id IN (1, 200)"), vectors, 3, shard_numbers=2000
    )
    assert [row[2] for row in rows_of(neighbors)] == [0, 2, 3, 0, 1, 2]


def test_skips_invalid_vectors_and_returns_all_neighbors_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.5, 3.0]),
        (3, [0.5, 3.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_clashing_columns(
        make_embeddings_df(spark, rows), "score", "features", "length"
    )
    assert rows_of(nearest_neighbors(vectors, vectors)) == [
        (1, 1, 3, 0.5),
        (1, 2, 2, -2.0),
        (2, 1, 3, -1.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.5),
        (3, 2, 2, -1.0),
    ]


def test_no_queries_or_candidates_returns_no_rows(spark):
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for inputs in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert nearest_neighbors(*inputs).isEmpty()
