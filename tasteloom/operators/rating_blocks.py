"""Ratings partitioned into blocks once and cached, so iterative jobs do not reshuffle them."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import replace
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tasteloom.kernels.arrays import (
    VectorBlock,
    as_array,
    as_lists,
    row_blocks,
    run_starts,
)
from tasteloom.kernels.packs import (
    RatingPack,
    serialize_arrays,
    serialize_runs,
    deserialize_arrays,
)
from tasteloom.limits import Limits
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import KeyProfile
from tasteloom.session import map_concurrently, materialize

LocalKernel = Callable[
    [Iterable[tuple[RatingPack, np.ndarray]]], Iterable[pa.RecordBatch]
]

PACKED_VECTORS_SCHEMA = "ids binary, vectors binary"
_PACK_SCHEMA = "ids binary, sizes binary, others binary, places binary, ratings binary, routes binary"
_BUNDLE_SCHEMA = "pack int, ids binary, others binary, ratings binary"
_BUNDLE_DTYPES = {"ids": np.int32, "others": np.int32, "ratings": np.float64}

# A packed rating takes 12 bytes, so an id and a block may hold these multiples of the task row limit.
_ID_PACKING_FACTOR = 4
_BLOCK_PACKING_FACTOR = 32

# Each extra block needs another copy of most vectors, so use more only when memory requires it.
_EXCHANGE_BLOCKS = 4
BLOCK_BYTES = 2**29

_ROUTED_VECTORS_SCHEMA = f"{PACKED_VECTORS_SCHEMA}, routes binary"


def can_pack(profile: KeyProfile) -> bool:
    """Return whether each id's ratings fit in a single pack."""
    return (
        profile.hot is None
        or profile.hot.filter(col("shards") > _ID_PACKING_FACTOR).isEmpty()
    )


def compute_min_blocks(n_ratings: int, limits: Limits) -> int:
    return math.ceil(n_ratings / (_BLOCK_PACKING_FACTOR * limits.task_rows))


def exchange_blocks(
    n_ratings: int, n_ids: int, vector_bytes: int, limits: Limits
) -> int:
    """Choose a low block count at which each block's ratings and referenced vectors fit in memory."""
    n_blocks = max(_EXCHANGE_BLOCKS, compute_min_blocks(n_ratings, limits))
    # Assume the worst case: a block needs the most vectors when ratings are uniform across ids.
    while (
        n_ids * (1 - (1 - 1 / n_blocks) ** (n_ratings / n_ids)) * vector_bytes
        > BLOCK_BYTES
    ):
        n_blocks += math.ceil(n_blocks / 4)
    return n_blocks


class RatingBlocks:
    """Ratings with uniformly distributed 32-bit ids, partitioned by ``side`` modulo ``n_blocks``.

    Each block is one partition of packs, cached for the duration of a ``with`` statement. Only
    ``routed`` packs record the destination blocks of their vectors, which ``apply`` requires.
    """

    def __init__(
        self,
        coded: DataFrame,
        side: str,
        n_ratings: int,
        n_blocks: int,
        routed: bool = True,
    ):
        [other_side] = set(PAIR_KEYS) - {side}
        limits = Limits.of(coded.sparkSession)
        n_packs = n_blocks * math.ceil(n_ratings / limits.task_rows / n_blocks)

        def bundle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in row_blocks(filter(len, batches), limits.task_rows // 4):
                yield _bundle_ratings(batch, n_packs)

        def build_pack(bundles: pa.Table) -> pa.RecordBatch:
            columns = (
                deserialize_arrays(bundles[name], dtype)
                for name, dtype in _BUNDLE_DTYPES.items()
            )
            pack = RatingPack.of(*map(np.concatenate, columns))
            routes = (
                _compute_routes(pack, n_blocks) if routed else np.empty(0, np.int64)
            )
            return serialize_arrays(**vars(pack), routes=routes)

        self.n_blocks, self._n_packs = n_blocks, n_packs
        ratings = coded.select(side, other_side, col("rating").cast("double"))
        self.packs = self._in_blocks(
            ratings.mapInArrow(bundle_partition, _BUNDLE_SCHEMA),
            build_pack,
            _PACK_SCHEMA,
        )

    def __enter__(self) -> RatingBlocks:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        self.packs.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self.packs.unpersist()

    def own_ids(self) -> DataFrame:
        """Return this side's distinct ``id`` values, read from the packs without a shuffle."""
        return self._listed("ids")

    def other_ids(self) -> DataFrame:
        """Return the other side's distinct ``id`` values."""
        return self._listed("others").distinct()

    def apply_with_own(
        self, vectors: DataFrame, kernel: LocalKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block's packs, paired with the float32 vectors of their own ids.

        ``vectors`` must contain exactly this side's ids. Packs are streamed in batches, so a task
        never loads its whole block.
        """

        def iter_packs_with_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[RatingPack, np.ndarray]]:
            for batch in batches:
                for pack, values in zip(
                    RatingPack.all_in(batch),
                    deserialize_arrays(batch["vectors"], np.float32),
                ):
                    yield pack, values.reshape(len(pack.ids), -1)

        packed = self._dealt(self._vectors_per_pack(vectors, np.float32).drop("ids"))
        joined = self.packs.join(packed.hint("merge"), ["block", "pack"])
        return joined.mapInArrow(
            lambda batches: kernel(iter_packs_with_vectors(batches)), schema
        )

    def pack_vectors(self, vectors: DataFrame, dtype: type) -> DataFrame:
        """Pack this side's ``id`` and ``features`` rows as input for the other side's ``apply``."""

        def pack_block(packs: pa.Table, vector_rows: pa.Table) -> pa.Table:
            lookup = VectorBlock(vector_rows)
            return _compute_routed_vectors(
                packs,
                lambda pack: lookup.matrix[lookup.locate(pa.array(pack.ids))],
                dtype,
            )

        block_id = pmod("id", lit(self.n_blocks)).alias("block")
        return self._meet(
            vectors.select("id", "features", block_id),
            pack_block,
            _ROUTED_VECTORS_SCHEMA,
        )

    def apply(
        self,
        other_vectors: DataFrame,
        kernel: Callable[[RatingPack, np.ndarray], np.ndarray],
        dtype: type,
    ) -> DataFrame:
        """Compute this side's packed vectors from the other side's using ``kernel``.

        Each vector is shuffled once per block that references it, rather than once per rating.
        """

        def route_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_routes = deserialize_arrays(batch["routes"], np.int64)
                for (ids, matrix), routes in zip(
                    decode_vector_blocks(batch, dtype), all_routes
                ):
                    block_ids, row_indices = np.divmod(routes, len(ids))
                    starts = run_starts(block_ids)
                    for block_id, indices in zip(
                        block_ids[starts], np.split(row_indices, starts[1:])
                    ):
                        yield _append_block_id(
                            serialize_arrays(ids=ids[indices], vectors=matrix[indices]),
                            block_id,
                        )

        def process_block(packs: pa.Table, received: pa.Table) -> pa.Table:
            ids, fixed = map(
                np.concatenate, zip(*decode_vector_blocks(received, dtype))
            )
            order = np.argsort(ids)
            ids = ids[order]

            def compute_vectors(pack: RatingPack) -> np.ndarray:
                row_indices = order[np.searchsorted(ids, pack.others)][pack.places]
                return kernel(replace(pack, places=row_indices), fixed)

            return _compute_routed_vectors(packs, compute_vectors, dtype)

        routed_vectors = other_vectors.mapInArrow(
            route_vectors, f"{PACKED_VECTORS_SCHEMA}, block int"
        )
        return self._meet(routed_vectors, process_block, _ROUTED_VECTORS_SCHEMA)

    def _listed(self, column: str) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids in deserialize_arrays(batch[column], np.int32):
                    yield pa.record_batch({"id": ids})

        return self.packs.select(column).mapInArrow(unpack, "id int")

    def _in_blocks(
        self, bundles: DataFrame, build_pack: Callable, schema: str
    ) -> DataFrame:
        """Build the packs and repartition them by block, so Spark can join them without a shuffle."""
        packs = materialize(self._row_per_pack(bundles, "pack", build_pack, schema))
        return self._dealt(packs).sortWithinPartitions("block", "pack")

    def _vectors_per_pack(self, vectors: DataFrame, dtype: type) -> DataFrame:
        def build_pack(vector_rows: pa.Table) -> pa.RecordBatch:
            block = VectorBlock(vector_rows)
            return serialize_arrays(
                ids=as_array(block.ids), vectors=block.matrix.astype(dtype, copy=False)
            )

        return self._row_per_pack(
            vectors.select("id", "features"), "id", build_pack, PACKED_VECTORS_SCHEMA
        )

    def _row_per_pack(
        self,
        df: DataFrame,
        key: str,
        build_pack: Callable,
        schema: str,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Reduce each pack's rows to one with ``build_pack``, adding ``block`` and ``pack`` columns."""
        n_blocks = self.n_blocks
        n_tasks = n_tasks or min(self._n_packs, Limits.of(df.sparkSession).max_tasks)

        def build_pack_row(group: pa.Table) -> pa.Table:
            row = _append_block_id(
                build_pack(group), group["pack"][0].as_py() % n_blocks
            )
            return pa.table(row).append_column("pack", group["pack"][:1])

        return (
            df.withColumn("pack", pmod(key, lit(self._n_packs)))
            .repartitionById(n_tasks, "pack")
            .groupBy("pack")
            .applyInArrow(build_pack_row, f"{schema}, block int, pack int")
        )

    def _meet(self, df: DataFrame, cogroup_fn: Callable, schema: str) -> DataFrame:
        packs, df = (side.toDF(*side.columns) for side in (self.packs, df))
        cogrouped = packs.groupBy("block").cogroup(self._dealt(df).groupBy("block"))
        return cogrouped.applyInArrow(cogroup_fn, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_blocks, "block")


class RatingBlockCache(ExitStack):
    """Blocks for one ratings dataset, built lazily and cached until the context exits."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark, self._lock = spark, Lock()
        self._blocks: dict[Hashable, tuple[RatingBlocks, ...]] = {}

    def get(
        self, layout: Hashable, build_blocks: Callable[[], Sequence[RatingBlocks]]
    ) -> tuple[RatingBlocks, ...]:
        with self._lock:
            if layout not in self._blocks:
                cached = map_concurrently(
                    self._spark, self.enter_context, build_blocks()
                )
                self._blocks[layout] = tuple(cached)
            return self._blocks[layout]


def unpack_vectors(packed: DataFrame, dtype: type) -> DataFrame:
    """Return one row of ``id`` and ``features`` for each packed vector."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in decode_vector_blocks(batch, dtype):
                yield pa.record_batch({"id": ids, "features": as_lists(matrix)})

    element_type = "float" if dtype is np.float32 else "double"
    return packed.select("ids", "vectors").mapInArrow(
        unpack, f"id int, features array<{element_type}>"
    )


def decode_vector_blocks(
    packed: pa.Table | pa.RecordBatch, dtype: type
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Deserialize each row of packed vectors into an ``(ids, matrix)`` pair."""
    decoded = zip(
        deserialize_arrays(packed["ids"], np.int32),
        deserialize_arrays(packed["vectors"], dtype),
    )
    return [(ids, values.reshape(len(ids), -1)) for ids, values in decoded]


def _bundle_ratings(batch: pa.RecordBatch, n_packs: int) -> pa.RecordBatch:
    """Serialize a batch into one row per pack, so Spark does not have to sort individual ratings."""
    if any(column.null_count for column in batch.columns[:2]):
        raise ValueError("Every rating must have a user and an item")
    ids, _, ratings = columns = list(map(as_array, batch.columns))
    pack_ids = ids % n_packs
    # Sort by rating within each pack, since runs of equal values compress well.
    order = np.lexsort((ratings, pack_ids.astype(np.min_scalar_type(n_packs))))
    starts = run_starts(pack_ids[order])
    serialized = [serialize_runs(column[order], starts) for column in columns]
    return pa.record_batch(
        [pack_ids[order[starts]], *serialized], ["pack", *_BUNDLE_DTYPES]
    )


def _compute_routes(pack: RatingPack, n_blocks: int) -> np.ndarray:
    """Return the sorted, distinct (destination block, id index) pairs, each encoded as one integer."""
    block_ids = (pack.others % n_blocks).astype(np.int64)
    routes = np.sort(block_ids[pack.places] * len(pack.ids) + pack.owners)
    return routes[run_starts(routes)]


def _compute_routed_vectors(
    packs: pa.Table, vector_fn: Callable[[RatingPack], np.ndarray], dtype: type
) -> pa.Table:
    rows = [
        serialize_arrays(ids=p.ids, vectors=vector_fn(p).astype(dtype))
        for p in RatingPack.all_in(packs)
    ]
    return pa.Table.from_batches(rows).append_column("routes", packs["routes"])


def _append_block_id(row: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    return row.append_column("block", pa.array([block_id], pa.int32()))
