"""Query-aware LSH with collision counting (Huang et al. 2015) over one shard of vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Each sorted projection is split into this many equal pages, so a page id fits in one byte.
_PAGES = 256
# Half-width of the window around the query, as a multiple of the search radius.
_REACH = 1.3
_GROWTH = 1.25
_MIN_RADIUS = 0.02
_PILOT_QUERIES = 32
_CACHED_COUNTERS = 2**17


@dataclass(frozen=True)
class LshParams:
    """LSH settings. A vector within the radius meets the threshold with probability >= ``chance``."""

    n_projections: int = 128
    chance: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.n_projections < 256 and 0 < self.chance < 1):
            raise ValueError("Need 1 to 255 projections and a chance between 0 and 1")

    @property
    def threshold(self) -> int:
        """The highest collision count whose binomial tail probability is at least ``chance``."""
        n = self.n_projections
        p_collision = math.erf(_REACH / math.sqrt(2))
        p_tail = 0.0
        for count in range(n, 0, -1):
            p_tail += (
                math.comb(n, count)
                * p_collision**count
                * (1 - p_collision) ** (n - count)
            )
            if p_tail >= self.chance:
                return count
        return 0


class CollisionIndex:
    """LSH index over non-zero, finite vectors, with one sorted array per random projection.

    The vectors are lifted onto a unit sphere with one extra dimension, which reduces maximum inner
    product search to nearest neighbour search (Neyshabur and Srebro 2015).
    """

    def __init__(self, vectors: np.ndarray, params: LshParams):
        self._vectors = vectors
        self._threshold = params.threshold
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        self._lifted = np.c_[
            scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))
        ]
        shape = (params.n_projections, self._lifted.shape[1])
        self._directions = np.random.default_rng(params.seed).standard_normal(shape)
        projections = self._directions @ self._lifted.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, self._page_at(np.arange(len(vectors))), axis=1
        )
        self.n_verified = 0

    def search(
        self, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` indices and inner products, breaking ties by lowest index."""
        normed = queries / np.abs(queries).max(axis=1, keepdims=True)
        normed = np.c_[
            normed / np.linalg.norm(normed, axis=1, keepdims=True),
            np.zeros(len(normed)),
        ]
        k = min(k, len(self._vectors))
        radius = self._first_radius(normed[:_PILOT_QUERIES], k)
        step = max(1, _CACHED_COUNTERS // len(self._vectors))
        return [
            result
            for i in range(0, len(queries), step)
            for result in self._expand(
                queries[i : i + step], normed[i : i + step], k, radius
            )
        ]

    def _first_radius(self, sample_queries: np.ndarray, k: int) -> float:
        """Estimate the typical final radius. Starting there saves passes without reducing recall."""
        cosines = np.partition(sample_queries @ self._lifted.T, -k, axis=1)[:, -k]
        return max(_distance(np.median(cosines)), _MIN_RADIUS)

    def _expand(
        self, queries: np.ndarray, normed: np.ndarray, k: int, radius: float
    ) -> list[tuple]:
        """Grow each query's search radius until it covers the top ``k`` (virtual rehashing)."""
        centres = self._directions @ normed.T
        radii = np.full(len(queries), radius)
        verified = np.zeros((len(queries), len(self._vectors)), dtype=bool)
        top_k = [(np.empty(0, np.intp), np.empty(0))] * len(queries)
        pending = list(range(len(queries)))
        while pending:
            collisions = self._collisions(centres[:, pending], radii[pending])
            candidate_masks = collisions >= self._threshold
            active, pending = pending, []
            for i, is_candidate in zip(active, candidate_masks):
                candidates = np.flatnonzero(is_candidate & ~verified[i])
                verified[i, candidates] = True
                indices, _ = top_k[i] = self._verify(
                    queries[i], candidates, top_k[i], k
                )
                required_radius = math.inf
                if len(indices) == k:
                    required_radius = _distance(self._lifted[indices[-1]] @ normed[i])
                if required_radius > radii[i]:
                    radii[i] = min(required_radius, radii[i] * _GROWTH)
                    pending.append(i)
        return top_k

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the query's windows that include the vector's page."""
        counts = np.zeros((len(radii), len(self._vectors)), np.uint8)
        windows = centres[:, None, :] + np.outer([-_REACH, _REACH], radii)
        ranks = np.array(
            [
                values.searchsorted(bounds)
                for values, bounds in zip(self._sorted, windows)
            ]
        )
        for pages, (first, last) in zip(self._pages, self._page_at(ranks)[..., None]):
            # Unsigned bytes wrap around, so one comparison tests both ends of the window.
            counts += (pages - first <= last - first).view(np.uint8)
        return counts

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple:
        self.n_verified += len(candidates)
        indices = np.concatenate([top_k[0], candidates])
        scores = np.concatenate(
            [top_k[1], np.einsum("ij,j->i", self._vectors[candidates], query)]
        )
        if len(scores) > k:
            keep_mask = ~(scores < np.partition(scores, -k)[-k])
            indices = indices[keep_mask]
            scores = scores[keep_mask]
        order = np.lexsort((indices, -scores))[:k]
        return indices[order], scores[order]

    def _page_at(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks * _PAGES // (len(self._vectors) + 1)).astype(np.uint8)


def _distance(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))
