"""Tests that compare each top-k search strategy with brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.kernels.arrays import VectorBlock, as_lists
from tasteloom.kernels.cells import (
    CellMap,
    CellStats,
    ProbePlan,
    nearest_centers,
    pack_cells,
    group_probes_by_pack,
)
from tasteloom.kernels.top_k import Matcher
from tasteloom.limits import BROADCAST_BYTES
from tasteloom.operators.search import Ranking, top_matches
from tasteloom.operators.search.cell_index import CellIndex
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import create_small_df
from tests import brute_force
from tests.support import (
    make_large_scale_settings,
    make_factors_df,
    get_physical_plan,
    rows_of,
    settings,
)


def make_vectors_with_ties(count: int, seed: int) -> brute_force.Vectors:
    """Build integer-valued vectors so scores are exact and often tie. A third are duplicates; some are zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-4, 5, (count, 3)).astype(float)
    vectors[::3], vectors[1::17] = [4, 4, -1], 0
    return dict(zip(rng.permutation(count).tolist(), vectors))


QUERIES = make_vectors_with_ties(40, seed=1)
CANDIDATES = make_vectors_with_ties(150, seed=2)

# Broadcast thresholds that fit the candidates, only the queries, and neither.
parametrize_broadcast_bytes = pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 4000, 0]
)


def tables(spark, *vector_sets, id_type: str = "bigint") -> list[VectorTable]:
    return VectorTable.measure(
        *(make_factors_df(spark, vectors, id_type) for vectors in vector_sets)
    )


def to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": np.arange(len(matrix)), "features": as_lists(matrix)})


@parametrize_broadcast_bytes
@pytest.mark.parametrize("k", [1, 10, 200])
def test_exact_search_matches_brute_force(spark, broadcast_bytes, k):
    with settings(
        spark, make_large_scale_settings(100) | {BROADCAST_BYTES: str(broadcast_bytes)}
    ):
        matches_df = top_matches(*tables(spark, QUERIES, CANDIDATES), Ranking(k))
        assert ("FlatMapCoGroups" in get_physical_plan(matches_df)) == (
            broadcast_bytes == 0
        )
        assert rows_of(matches_df) == brute_force.top_matches(QUERIES, CANDIDATES, k)


@parametrize_broadcast_bytes
def test_excluded_pairs_are_replaced_by_remaining_candidates(spark, broadcast_bytes):
    excluded = {row[0:3:2] for row in brute_force.top_matches(QUERIES, CANDIDATES, 25)}
    excluded |= (
        {(0, c) for c in CANDIDATES}
        | {(1, c) for c in range(146)}
        | {(999, 1), (2, 999)}
    )
    excluded_df = create_small_df(
        spark, list(excluded) * 2, "query_id long, match_id long"
    )
    with settings(
        spark, make_large_scale_settings(100) | {BROADCAST_BYTES: str(broadcast_bytes)}
    ):
        matches_df = top_matches(
            *tables(spark, QUERIES, CANDIDATES), Ranking(10), excluded_df
        )
        assert rows_of(matches_df) == brute_force.top_matches(
            QUERIES, CANDIDATES, 10, excluded
        )


def test_skips_self_matches_with_string_ids(spark, either_way):
    vectors = {f"é{key}": vector for key, vector in CANDIDATES.items()}
    matches_df = top_matches(
        *tables(spark, vectors, vectors, id_type="string"), Ranking(5, skip_self=True)
    )
    assert rows_of(matches_df) == brute_force.top_matches(
        vectors, vectors, 5, {(key, key) for key in vectors}
    )


def test_probes_are_grouped_into_one_entry_per_query_and_pack():
    packs = pack_cells(np.array([3, 4, 0, 25, 5, 5, 1]), limit=10)
    assert list(packs) == [0, 0, 0, 3, 4, 4, 6]
    grouped_probes = group_probes_by_pack(
        pa.array([[0, 1, 5], [], [4, 5]], pa.list_(pa.int32())), packs
    )
    assert grouped_probes.to_pylist() == [
        [{"pack": 0, "cells": [0, 1]}, {"pack": 4, "cells": [5]}],
        [],
        [{"pack": 4, "cells": [4, 5]}],
    ]


def test_packed_cell_search_matches_brute_force(spark):
    excluded = {row[0:3:2] for row in brute_force.top_matches(QUERIES, CANDIDATES, 5)}
    excluded_df = create_small_df(spark, list(excluded), "query_id long, match_id long")
    with settings(spark, make_large_scale_settings(600)):
        matches_df = top_matches(
            *tables(spark, QUERIES, CANDIDATES), Ranking(3), excluded_df
        )
        assert rows_of(matches_df) == brute_force.top_matches(
            QUERIES, CANDIDATES, 3, excluded
        )


def test_broadcast_index_matches_brute_force(spark):
    queries, candidates = tables(spark, QUERIES, CANDIDATES)
    matches_df = CellIndex(candidates, Ranking(10)).search(queries)
    assert rows_of(matches_df) == brute_force.top_matches(QUERIES, CANDIDATES, 10)


@pytest.mark.parametrize("recall", [1.0, 0.9])
def test_empty_queries_or_candidates_return_no_matches(spark, either_way, recall):
    populated, zero_vectors, no_vectors = tables(spark, QUERIES, {1: [0, 0, 0]}, {})
    for empty in (no_vectors, zero_vectors.directions()):
        assert not top_matches(populated, empty, Ranking(3), recall=recall).collect()
        assert not top_matches(empty, populated, Ranking(3), recall=recall).collect()


def test_approximate_search_reaches_target_recall_on_unclustered_data(spark):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(1500, 24))
    candidates = rng.normal(size=(3000, 24))
    vector_tables = tables(spark, dict(enumerate(queries)), dict(enumerate(candidates)))
    matches = top_matches(*vector_tables, Ranking(10), recall=0.9).toArrow()
    tenth_best = np.sort(queries @ candidates.T)[:, -10]
    assert len(matches) == 15_000
    assert (
        np.mean(matches["score"].to_numpy() >= tenth_best[matches["query_id"]] - 1e-9)
        >= 0.88
    )


def test_duplicate_vectors_tie_regardless_of_position_in_large_block():
    rng = np.random.default_rng(3)
    candidates = rng.normal(size=(10_001, 33))
    duplicate_ids = [0, 4095, 4096, 7777, 10_000]
    candidates[duplicate_ids] = 5 + rng.random(33)
    matcher = Matcher(VectorBlock(to_record_batch(candidates)), Ranking(4))
    matches = matcher.match(to_record_batch(rng.random((70, 33))))
    assert matches["match_id"].to_pylist() == duplicate_ids[:4] * 70


def test_bounds_prune_most_cells_of_clustered_data_without_losing_matches():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 8))[rng.integers(40, size=2000)]
    points += rng.normal(scale=0.05, size=points.shape)
    cell_stats = CellStats.learn(points, 120)
    in_cell = nearest_centers(points, cell_stats.centers)[:, None] == np.arange(
        len(cell_stats.centers)
    )
    radii = (
        in_cell * np.linalg.norm(points[:, None] - cell_stats.centers, axis=2)
    ).max(axis=0)
    max_norms = (in_cell * np.linalg.norm(points, axis=1)[:, None]).max(axis=0)
    cells = CellMap(
        cell_stats, in_cell.sum(axis=0), radii, max_norms, np.arange(len(radii))
    )

    queries = rng.normal(size=(100, 8))
    scores = queries @ points.T
    score_thresholds = np.sort(scores)[:, -10]
    batch = to_record_batch(queries).append_column("floor", pa.array(score_thresholds))
    probe_plan = ProbePlan(Ranking(10), math.inf, 10)
    is_probed = probe_plan.home(cells, batch) | probe_plan.further(cells, batch)
    assert is_probed[(scores >= score_thresholds[:, None]) @ in_cell].all()
    assert is_probed.mean() < 0.15


def test_rejects_invalid_k_and_recall(spark):
    with pytest.raises(ValueError, match="at least one place"):
        Ranking(0)
    with pytest.raises(ValueError, match="recall"):
        top_matches(*tables(spark, QUERIES, CANDIDATES), Ranking(1), recall=0)
