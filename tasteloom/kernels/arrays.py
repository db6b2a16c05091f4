"""Conversions between Arrow batches and NumPy blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels allocate a small matrix per group, so limit the number of groups in a block.
_GROUPS_PER_BLOCK = 1024


def as_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = as_array(pc.list_flatten(column))
    return values.reshape(len(column), len(values) // max(len(column), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(key: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    starts = run_starts(key)
    return np.arange(len(key)) - np.repeat(starts, np.diff(starts, append=len(key)))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class VectorBlock:
    """Vectors sorted by ascending id, so that index order matches id order."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        sorted_table = pa.table(table).sort_by("id")
        self.ids = sorted_table["id"].combine_chunks()
        self.matrix = as_matrix(sorted_table["features"])
        self._keys = as_array(self.ids)

    def locate(self, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each id, or -1 if it is not in the block."""
        lookup_ids = as_array(ids)
        if not len(self._keys):
            return np.full(len(lookup_ids), -1)
        positions = np.searchsorted(self._keys, lookup_ids).clip(
            max=len(self._keys) - 1
        )
        return np.where(self._keys[positions] == lookup_ids, positions, -1)


@dataclass(frozen=True)
class GroupBlock:
    """A batch of complete groups, each stored as contiguous rows."""

    rows: pa.RecordBatch
    starts: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return as_array(self.rows[column])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.rows))

    @property
    def owners(self) -> np.ndarray:
        """The group index of each row."""
        return np.repeat(np.arange(len(self.starts)), self.sizes)

    def heads(self, column: str) -> pa.Array:
        """Return the first value of ``column`` in each group."""
        return self.rows[column].take(self.starts)


def row_blocks(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches to at least ``min_rows`` rows each. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def sums_by_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``features`` by ``id`` across batches, keeping one running total per id in memory."""
    totals: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*totals, batch]).sort_by("id")
        starts = run_starts(as_array(rows["id"]))
        sums = as_lists(np.add.reduceat(as_matrix(rows["features"]), starts))
        totals = [pa.record_batch([rows["id"].take(starts), sums], schema=batch.schema)]
    yield from totals


def group_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[GroupBlock]:
    """Rechunk batches already sorted by ``keys`` so that no group spans two blocks."""

    def find_group_starts(rows: pa.RecordBatch) -> np.ndarray:
        return run_starts(*(as_array(rows[key]) for key in keys))

    def build_blocks(chunks: list[pa.RecordBatch]) -> Iterator[GroupBlock]:
        rows = pa.concat_batches(chunks)
        bounds = np.append(find_group_starts(rows), len(rows))
        for start in range(0, len(bounds) - 1, _GROUPS_PER_BLOCK):
            offsets = bounds[start : start + _GROUPS_PER_BLOCK + 1]
            yield GroupBlock(
                rows.slice(offsets[0], offsets[-1] - offsets[0]),
                offsets[:-1] - offsets[0],
            )

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = find_group_starts(batch)[-1]
        if last_start or (
            pending and any(batch[k][0] != pending[0][k][0] for k in keys)
        ):
            yield from build_blocks([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield from build_blocks(pending)
