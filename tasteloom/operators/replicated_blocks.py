"""Rating blocks that share one materialized copy of the other side's vectors.

With few blocks, each needs most of those vectors, and a shuffle would write them once per block.
Here they are written once and read by every block, like a broadcast that bypasses the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, when

from tasteloom.kernels.packs import RatingPack, serialize_arrays
from tasteloom.limits import Limits
from tasteloom.operators.rating_blocks import (
    BLOCK_BYTES,
    PACKED_VECTORS_SCHEMA,
    RatingBlocks,
    exchange_blocks,
    decode_vector_blocks,
)
from tasteloom.session import materialize

_PACK_COLUMNS = [field.name for field in fields(RatingPack)]

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_PARTITION_STRIDE = 2**33


def can_replicate(n_ids: int, vector_bytes: int) -> bool:
    """Return whether all of a side's vectors fit within one block's memory limit."""
    return n_ids * vector_bytes <= BLOCK_BYTES


def replicated_blocks(
    n_ratings: int, n_ids: int, vector_bytes: int, limits: Limits
) -> int:
    """Choose a block count, adding blocks for idle cores while each has more ratings than vectors."""
    parallelism = min(
        limits.cores, math.ceil(2 * n_ratings / limits.task_rows), n_ratings // n_ids
    )
    return max(parallelism, exchange_blocks(n_ratings, n_ids, vector_bytes, limits))


class ReplicatedBlocks(RatingBlocks):
    """Rating blocks for when the other side's ``n_others`` vectors satisfy ``can_replicate``."""

    def __init__(
        self, coded: DataFrame, side: str, n_ratings: int, n_blocks: int, n_others: int
    ):
        super().__init__(coded, side, n_ratings, n_blocks, routed=False)
        self._n_others = n_others

    def pack_vectors(self, vectors: DataFrame, dtype: type) -> DataFrame:
        return materialize(
            self._vectors_per_pack(vectors, dtype).select("ids", "vectors")
        )

    def apply(
        self,
        other_vectors: DataFrame,
        kernel: Callable[[RatingPack, np.ndarray], np.ndarray],
        dtype: type,
    ) -> DataFrame:
        """Compute and materialize this side's packed vectors from the other side's using ``kernel``."""
        n_others = self._n_others

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packs, ids, fixed = _assemble_block_inputs(batches, n_others, dtype)
            order = np.argsort(ids)
            ids = ids[order]
            for pack in packs:
                row_indices = order[np.searchsorted(ids, pack.others)][pack.places]
                solved = kernel(replace(pack, places=row_indices), fixed)
                yield serialize_arrays(ids=pack.ids, vectors=solved.astype(dtype))

        return materialize(
            self._beside_each_block(other_vectors).mapInArrow(
                process_block, PACKED_VECTORS_SCHEMA
            )
        )

    def _in_blocks(
        self, bundles: DataFrame, build_pack: Callable, schema: str
    ) -> DataFrame:
        """Build each block's packs in its own partition. Nothing joins by block, so skip the reshuffle."""
        return self._row_per_pack(bundles, "pack", build_pack, schema, self.n_blocks)

    def _beside_each_block(self, other_vectors: DataFrame) -> DataFrame:
        """Return one partition per block, holding each of its packs and every vector row exactly once."""
        is_first = monotonically_increasing_id() % _PARTITION_STRIDE == 0
        vectors = other_vectors.coalesce(1).select(
            col("ids").alias("vector_ids"), "vectors", is_first.alias("first_vectors")
        )
        packs = self.packs.select(*_PACK_COLUMNS, is_first.alias("first_pack"))
        include_pack = col("first_vectors")
        include_vectors = col("first_pack")
        joined = vectors.join(
            packs.hint("shuffle_replicate_nl"), include_pack | include_vectors
        )
        return joined.select(
            *(when(include_pack, packs[name]).alias(name) for name in _PACK_COLUMNS),
            when(include_vectors, col("vector_ids")).alias("vector_ids"),
            when(include_vectors, col("vectors")).alias("vectors"),
        )


def _assemble_block_inputs(
    batches: Iterator[pa.RecordBatch], n_vectors: int, dtype: type
) -> tuple[list[RatingPack], np.ndarray, np.ndarray | None]:
    """Read a block's packs, and load the other side's ids and vectors into preallocated arrays."""
    packs = []
    ids = np.empty(n_vectors, np.int32)
    matrix = None
    offset = 0
    for batch in batches:
        packs += RatingPack.all_in(
            batch.select(_PACK_COLUMNS).filter(batch["ids"].is_valid())
        )
        vectors = batch.select(["vector_ids", "vectors"]).rename_columns(
            ["ids", "vectors"]
        )
        for row_index in np.flatnonzero(vectors["ids"].is_valid()):
            [(chunk_ids, chunk_matrix)] = decode_vector_blocks(
                vectors.slice(row_index, 1), dtype
            )
            if matrix is None:
                matrix = np.empty((n_vectors, chunk_matrix.shape[1]), dtype)
            span = slice(offset, offset + len(chunk_matrix))
            ids[span], matrix[span], offset = chunk_ids, chunk_matrix, span.stop
    return packs, ids[:offset], matrix
