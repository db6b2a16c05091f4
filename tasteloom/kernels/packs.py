"""Sparse rating blocks grouped by id, with per-id sums over batches of a few thousand ratings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import run_starts
from tasteloom.kernels.least_squares import solve_ridge

_RATINGS_PER_BATCH = 4096
_IDS_PER_BATCH = 256


def serialize_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into one row of binary columns, which Spark treats as opaque bytes."""
    return pa.record_batch({name: [array.tobytes()] for name, array in arrays.items()})


def deserialize_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def serialize_runs(array: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize each run of the array as one binary value."""
    offsets = (np.append(starts, len(array)) * array.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


@dataclass(frozen=True)
class RatingPack:
    """All ratings for a set of ``ids`` in a CSR-like layout; ``places`` indexes into ``others``."""

    ids: np.ndarray
    sizes: np.ndarray
    others: np.ndarray
    places: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, other_ids: np.ndarray, ratings: np.ndarray
    ) -> RatingPack:
        if not np.isfinite(ratings).all():
            raise ValueError("Every rating must be a finite number")
        order = np.argsort((ids.astype(np.int64) << 32) + other_ids.view(np.uint32))
        others, indices = np.unique(other_ids[order], return_inverse=True)
        ids, sizes = np.unique(ids, return_counts=True)
        return cls(
            ids,
            sizes.astype(np.int32),
            others,
            indices.astype(np.int32),
            ratings[order],
        )

    @classmethod
    def all_in(cls, rows: pa.Table | pa.RecordBatch) -> list[RatingPack]:
        int_fields = (
            deserialize_arrays(rows[name], np.int32)
            for name in ("ids", "sizes", "others", "places")
        )
        return list(
            map(cls, *int_fields, deserialize_arrays(rows["ratings"], np.float64))
        )

    @property
    def owners(self) -> np.ndarray:
        """The index into ``ids`` for each rating."""
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)

    def transposed(self) -> RatingPack:
        """Return the same ratings grouped by ``others`` instead of ``ids``."""
        sort_keys = self.places.astype(np.min_scalar_type(len(self.others)))
        order = np.argsort(sort_keys, kind="stable")
        sizes = np.bincount(self.places)
        return RatingPack(
            self.others, sizes, self.ids, self.owners[order], self.ratings[order]
        )

    def stacks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch ids by rating count, yielding their indices and a row of rating indices per id."""
        starts = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.sizes, kind="stable")
        for bucket in np.split(order, run_starts(self.sizes[order])[1:]):
            size = int(self.sizes[bucket[0]])
            batch_size = min(max(_RATINGS_PER_BATCH // size, 1), _IDS_PER_BATCH)
            for offset in range(0, len(bucket), batch_size):
                id_idx = bucket[offset : offset + batch_size]
                yield id_idx, starts[id_idx, None] + np.arange(size)

    def vectors_at(self, rows: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        return fixed.take(self.places[rows], axis=0).astype(np.float64, copy=False)

    def pieces(
        self, rows: np.ndarray, fixed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a batch's ratings and their fixed-side vectors, splitting long rows into chunks."""
        for offset in range(0, rows.shape[1], _RATINGS_PER_BATCH):
            chunk = rows[:, offset : offset + _RATINGS_PER_BATCH]
            yield self.ratings[chunk][:, None, :], self.vectors_at(chunk, fixed)

    def equations(
        self, rows: np.ndarray, fixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute V'V and V'r for each id in a batch."""
        gram = moments = 0.0
        for ratings, vectors in self.pieces(rows, fixed):
            gram += vectors.transpose(0, 2, 1) @ vectors
            moments += (ratings @ vectors)[:, 0]
        return gram, moments

    def times(self, fixed: np.ndarray) -> np.ndarray:
        """Compute the rating-weighted sum of fixed-side vectors for each id."""
        sums = np.zeros((len(self.ids), fixed.shape[1]))
        for id_idx, rows in self.stacks():
            for ratings, vectors in self.pieces(rows, fixed):
                sums[id_idx] += (ratings @ vectors)[:, 0]
        return sums


@dataclass(frozen=True)
class HalfStep:
    """An ALS half-step, which solves for each id's factors with the other side held fixed.

    See ``solve_explicit`` and ``solve_implicit``.
    """

    reg_param: float
    alpha: float | None = None

    def __call__(
        self, pack: RatingPack, fixed: np.ndarray, whole_gram: np.ndarray | None = None
    ) -> np.ndarray:
        factors = np.empty((len(pack.ids), fixed.shape[1]))
        for id_idx, rows in pack.stacks():
            counts = pack.sizes[id_idx]
            if self.alpha is None and rows.shape[1] < fixed.shape[1]:
                # With fewer ratings than dimensions, V'(VV' + penalty)^-1 r is the smaller system.
                vectors = pack.vectors_at(rows, fixed)
                dual_gram = vectors @ vectors.transpose(0, 2, 1)
                weights = solve_ridge(
                    dual_gram, pack.ratings[rows], self.reg_param * counts
                )
                factors[id_idx] = (weights[:, None, :] @ vectors)[:, 0]
            else:
                factors[id_idx] = self.finish(
                    counts, *pack.equations(rows, fixed), whole_gram
                )
        return factors

    def finish(
        self,
        counts: np.ndarray,
        gram: np.ndarray,
        moments: np.ndarray,
        whole_gram: np.ndarray | None,
    ) -> np.ndarray:
        if self.alpha is not None:
            gram = whole_gram + self.alpha * gram
            moments = (1 + self.alpha) * moments
        return solve_ridge(gram, moments, self.reg_param * counts)
