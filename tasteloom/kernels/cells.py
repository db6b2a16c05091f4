"""Clustering, score bounds and cell probing for inverted file (IVF) vector search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import VectorBlock, as_array, as_matrix, run_starts
from tasteloom.kernels.top_k import Matcher, Ranking, merge_top_k, with_score_thresholds

_SCORES_PER_BATCH = 2**18
_CENTERING_STEPS = 6

# Minimum cell count and candidate count (as a multiple of k) for a query's initial probes.
_MIN_INITIAL_PROBES = 2
_INITIAL_CANDIDATE_FACTOR = 4

# Relative tolerance that keeps the bounds valid under floating-point rounding.
_BOUND_MARGIN = 1e-7

# Returns a boolean mask of shape (n_queries, n_cells) selecting the cells to probe.
CellSelector = Callable[["CellMap", pa.RecordBatch], np.ndarray]


def _row_slices(n_rows: int, n_cells: int) -> list[slice]:
    """Split a batch into slices small enough to score against all cells at once."""
    step = max(1, _SCORES_PER_BATCH // n_cells)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half_sq_norms = 0.5 * (centers**2).sum(axis=1)
    return np.concatenate(
        [
            (points[row_slice] @ centers.T - half_sq_norms).argmax(axis=1)
            for row_slice in _row_slices(len(points), len(centers))
        ]
    )


@dataclass(frozen=True)
class CellStats:
    """Each cell's center and variances along the principal axes, estimated from a sample."""

    centers: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, n_cells: int) -> CellStats:
        """Fit k-means, initialized with the first ``n_cells`` points of a shuffled sample."""
        centers = sample[:n_cells]
        for _ in range(_CENTERING_STEPS):
            _, labels = np.unique(nearest_centers(sample, centers), return_inverse=True)
            centers = _cell_sums(labels, sample) / np.bincount(labels)[:, None]
        residuals = sample - centers[labels]
        axes = np.linalg.eigh(residuals.T @ residuals).eigenvectors
        sq_projections = (residuals @ axes) ** 2
        # Add one average pseudo-observation per cell, so sparsely sampled cells have some variance.
        totals = _cell_sums(labels, sq_projections) + sq_projections.mean(axis=0)
        return cls(centers, axes, totals / (np.bincount(labels) + 1)[:, None])

    def score_moments(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the mean and standard deviation of each query's scores in each cell."""
        return queries @ self.centers.T, np.sqrt(
            (queries @ self.axes) ** 2 @ self.variances.T
        )


@dataclass(frozen=True)
class CellMap:
    """Sampled and exact cell statistics, used to select the cells that a query probes.

    Per cell, ``radii`` is the maximum member distance from the center, ``longest`` the maximum
    member norm, and ``id_order`` the cell's position when cells are sorted by minimum id.
    """

    shapes: CellStats
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    id_order: np.ndarray

    def ceilings(self, queries: np.ndarray, center_scores: np.ndarray) -> np.ndarray:
        """Return score upper bounds: the tightest of the norm, ball and distance bounds."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        center_sq_dist = (
            norms**2 + (self.shapes.centers**2).sum(axis=1) - 2 * center_scores
        )
        ball_dist = (np.sqrt(center_sq_dist.clip(min=0)) - self.radii).clip(min=0)
        sq_norm_sums = norms**2 + self.longest**2
        bounds = np.minimum(norms * self.longest, center_scores + norms * self.radii)
        return (
            np.minimum(bounds, (sq_norm_sums - ball_dist**2) / 2)
            + _BOUND_MARGIN * sq_norm_sums
        )


@dataclass(frozen=True)
class ProbePlan:
    """Selects a query's initial cells, then any others that could meet its score threshold.

    With an infinite ``reach``, only cells that provably cannot meet it are pruned. A finite
    ``reach`` also prunes cells whose mean score is more than that many standard deviations below
    the threshold. A zero query ties on every candidate, so it needs only the ``usable_ties``
    cells with the lowest ids.
    """

    ranking: Ranking
    reach: float
    usable_ties: float

    def home(self, cells: CellMap, queries: pa.RecordBatch) -> np.ndarray:
        """Return a mask of each query's top cells, covering several times ``k`` candidates."""
        scores = as_matrix(queries["features"]) @ cells.shapes.centers.T
        order = np.argsort(np.where(cells.sizes > 0, -scores, np.inf))
        sizes = cells.sizes[order]
        is_needed = (
            sizes.cumsum(axis=1) - sizes < _INITIAL_CANDIDATE_FACTOR * self.ranking.k
        )
        is_needed[:, :_MIN_INITIAL_PROBES] = True
        mask = np.empty_like(is_needed)
        np.put_along_axis(mask, order, is_needed, axis=1)
        return mask

    def further(self, cells: CellMap, queries: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the remaining cells to probe, given the thresholds in ``floor``."""
        vectors = as_matrix(queries["features"])
        thresholds = (
            as_array(queries["floor"].fill_null(-np.inf))[:, None]
            - self.ranking.tie_width
        )
        mean, std = cells.shapes.score_moments(vectors)
        mask = cells.ceilings(vectors, mean) >= thresholds
        if np.isfinite(self.reach):
            mask &= mean + self.reach * std >= thresholds
        mask[~vectors.any(axis=1)] = cells.id_order < self.usable_ties
        return mask & ~self.home(cells, queries)


def select_cells(
    cells: CellMap, queries: pa.RecordBatch, selector: CellSelector
) -> pa.ListArray:
    """Return the list of cells chosen by ``selector`` for each query."""
    cell_lists = []
    for row_slice in _row_slices(len(queries), len(cells.sizes)):
        mask = selector(cells, queries[row_slice])
        offsets = np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32)
        cell_lists.append(
            pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))
        )
    return pa.concat_arrays(cell_lists)


@dataclass(frozen=True)
class CellMatcher:
    """Executes a probe plan within one task, for an index that is small enough to broadcast."""

    cells: CellMap
    itinerary: ProbePlan
    matchers: Mapping[int, Matcher]

    def match(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        ranking = self.itinerary.ranking
        initial = merge_top_k(self._visit(queries, self.itinerary.home), ranking)
        remaining = self._visit(
            with_score_thresholds(queries, initial, ranking.k), self.itinerary.further
        )
        return merge_top_k([initial, *remaining], ranking)

    def _visit(
        self, queries: pa.RecordBatch, selector: CellSelector
    ) -> list[pa.RecordBatch]:
        probes = select_cells(self.cells, queries, selector)
        return list(probe_cells(queries, probes, self.matchers))


def build_cell_matchers(members: pa.Table, ranking: Ranking) -> dict[int, Matcher]:
    """Build a matcher for each non-empty ``cell``."""
    ordered = members.sort_by("cell")
    runs = np.unique(as_array(ordered["cell"]), return_index=True, return_counts=True)
    return {
        cell: Matcher(VectorBlock(ordered.slice(*run)), ranking)
        for cell, *run in zip(*runs)
    }


def probe_cells(
    queries: pa.RecordBatch | pa.Table,
    probes: pa.ListArray,
    matchers: Mapping[int, Matcher],
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's matches for the queries that probe it."""
    query_idx = as_array(probes.value_parent_indices())
    cells = as_array(probes.flatten())
    order = np.argsort(cells, kind="stable")
    starts = run_starts(cells[order])
    for cell, cell_query_idx in zip(
        cells[order[starts]], np.split(query_idx[order], starts[1:])
    ):
        if cell in matchers:
            yield matchers[cell].match(queries.take(cell_query_idx))


def pack_cells(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Assign consecutive cells to packs of up to ``limit`` members, keyed by their first cell."""
    pack_ids, pack_size = [], math.inf
    for size in sizes:
        is_full = pack_size + size > limit
        pack_ids.append(len(pack_ids) if is_full else pack_ids[-1])
        pack_size = size if is_full else pack_size + size
    return np.array(pack_ids, np.int32)


def group_probes_by_pack(probes: pa.ListArray, pack_ids: np.ndarray) -> pa.ListArray:
    """Group each query's ascending cell ids into one (``pack``, ``cells``) struct per pack."""
    cells = probes.flatten()
    query_idx = as_array(probes.value_parent_indices())
    probe_packs = pack_ids[as_array(cells)]
    starts = run_starts(query_idx, probe_packs)
    cell_lists = pa.ListArray.from_arrays(np.r_[starts, len(cells)], cells)
    groups = pa.StructArray.from_arrays(
        [probe_packs[starts], cell_lists], ["pack", "cells"]
    )
    return pa.ListArray.from_arrays(
        query_idx[starts].searchsorted(range(len(probes) + 1)), groups
    )


def _cell_sums(labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(labels, values) for values in rows.T])
