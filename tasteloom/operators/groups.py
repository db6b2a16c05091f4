"""Batched execution of NumPy kernels over many small groups.

``applyInPandas`` calls Python once per group, and for per-user groups that overhead exceeds the
computation. Here the rows are sorted by group, and a kernel receives a block of complete groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.kernels.arrays import GroupBlock, as_matrix, group_blocks
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import materialize

Kernel = Callable[[GroupBlock], pa.RecordBatch]
TaskKernel = Callable[[Iterator[GroupBlock]], Iterator[pa.RecordBatch]]
VectorKernel = Callable[[GroupBlock, np.ndarray], pa.RecordBatch]


class GroupedRows:
    """Rows grouped by ``keys`` across ``n_tasks`` partitions.

    Each group must fit in memory, so the caller must bound its size, usually by salting the keys.
    With ``reused``, the rows are shuffled once and materialized for reuse across iterations.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], n_tasks: int, reused: bool = False
    ):
        self._keys = list(keys)
        self._n_tasks = n_tasks
        self._arranged = (
            materialize(self._arrange(rows)) if reused else self._arrange(rows)
        )
        self._rows = self._arranged if reused else rows
        self._profiles: dict[str, KeyProfile] = {}

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        return _apply_kernel(self._arranged, self._keys, kernel, schema)

    def apply_per_task(
        self, kernel: TaskKernel, n_tasks: int, schema: str
    ) -> DataFrame:
        """Run the kernel once on each of at most ``n_tasks`` partitions, to sum across blocks."""
        keys = self._keys
        rows = self._arranged.coalesce(n_tasks)
        return rows.mapInArrow(
            lambda batches: kernel(group_blocks(batches, keys)), schema
        )

    def apply_with_vectors(
        self, vectors: VectorTable, key: str, kernel: VectorKernel, schema: str
    ) -> DataFrame:
        """Apply the kernel with the vector for each row's ``key``, dropping unmatched rows.

        A small table is broadcast and looked up inside the tasks to avoid shuffling vectors. A
        large one is joined to the rows first.
        """
        if vectors.is_small:
            return self._apply_with_shared(vectors, key, kernel, schema)
        profile = self._profiles.setdefault(key, KeyProfile(self._rows, key))
        joined = vectors.join_to(self._rows, key, "_vector", profile=profile)
        return _apply_kernel(
            self._arrange(joined),
            self._keys,
            lambda groups: kernel(groups, as_matrix(groups.rows["_vector"])),
            schema,
        )

    def _apply_with_shared(
        self, vectors: VectorTable, key: str, kernel: VectorKernel, schema: str
    ) -> DataFrame:
        broadcast_vectors = vectors.shared_block
        keys = self._keys

        def lookup_positions(batch: pa.RecordBatch) -> pa.RecordBatch:
            positions = broadcast_vectors.value.locate(batch[key])
            return batch.append_column("_position", pa.array(positions)).filter(
                positions >= 0
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in group_blocks(map(lookup_positions, batches), keys):
                yield kernel(
                    groups, broadcast_vectors.value.matrix[groups["_position"]]
                )

        return self._arranged.mapInArrow(process_partition, schema)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._n_tasks, *self._keys).sortWithinPartitions(
            *self._keys
        )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by the tile ``keys`` and call the kernel once per tile."""
    # toDF assigns new column ids, avoiding ambiguity when both sides derive from one DataFrame.
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(kernel, schema)


def _apply_kernel(
    sorted_rows: DataFrame, keys: list[str], kernel: Kernel, schema: str
) -> DataFrame:
    return sorted_rows.mapInArrow(
        lambda batches: map(kernel, group_blocks(batches, keys)), schema
    )
