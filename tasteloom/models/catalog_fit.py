"""ALS for many users and a small catalog, without shuffling user vectors.

Each pass solves the users against the broadcast item vectors and immediately accumulates them into
the items' normal equations. Only those partial sums are shuffled, and their size does not depend
on the number of users.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.kernels.arrays import as_array, as_lists
from tasteloom.kernels.least_squares import unpack_terms
from tasteloom.kernels.packs import (
    HalfStep,
    RatingPack,
    serialize_arrays,
    deserialize_arrays,
)
from tasteloom.limits import Limits
from tasteloom.models.als_input import AlsInput, FactorInitializer
from tasteloom.operators.rating_blocks import (
    PACKED_VECTORS_SCHEMA,
    LocalKernel,
    RatingBlocks,
    can_pack,
    compute_min_blocks,
    decode_vector_blocks,
)
from tasteloom.session import batches_of, materialize

_MAX_TASK_SUMS = 2**23
_SUMS_SCHEMA = "ids binary, terms binary, whole_gram binary, part int"


def has_small_catalog(als_input: AlsInput, rank: int) -> bool:
    """Check that all item sums fit in a task, and users far outnumber items or an item is hot."""
    users = als_input.users.profile
    items = als_input.items.profile
    limits = Limits.of(als_input.coded.sparkSession)
    return (
        items.n_keys * rank**2 / 2 <= _MAX_TASK_SUMS
        and limits.can_broadcast(items.table_bytes(rank))
        and (users.n_keys >= 4 * items.n_keys or items.hot is not None)
        and can_pack(users)
    )


def fit_small_catalog(
    als_input: AlsInput,
    start: FactorInitializer,
    step: HalfStep,
    rank: int,
    snapshot_iters: Sequence[int],
) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Return user and item vectors, with encoded ids, after each iteration in ``snapshot_iters``."""
    spark = als_input.coded.sparkSession
    n_ratings = als_input.n_ratings
    snapshots = {}
    limits = Limits.of(spark)
    parallelism = min(limits.cores, math.ceil(2 * n_ratings / limits.task_rows))
    n_blocks = max(parallelism, compute_min_blocks(n_ratings, limits))
    # A pack exceeds this byte limit, so a task reads one pack at a time regardless of block size.
    with als_input.by_user(n_blocks) as blocks, batches_of(spark, limits.task_rows):
        catalog = np.sort(as_array(blocks.other_ids().toArrow()["id"]))
        sum_items = partial(_item_sums, catalog, rank, min(n_blocks, len(catalog)))
        sums = blocks.apply_with_own(start(blocks.own_ids()), sum_items, _SUMS_SCHEMA)
        for iteration in range(1, max(snapshot_iters) + 1):
            items = _solve_items(sums, step, rank, n_blocks)
            with_users = partial(_apply_with_users, blocks, step, catalog, items)
            sums = with_users(sum_items, _SUMS_SCHEMA)
            if iteration in snapshot_iters:
                users = with_users(_user_vectors, "id int, features array<float>")
                table = pa.table({"id": catalog, "features": as_lists(items)})
                snapshots[iteration] = materialize(users), materialize(
                    spark.createDataFrame(table)
                )
    return snapshots


def _apply_with_users(
    blocks: RatingBlocks,
    step: HalfStep,
    catalog: np.ndarray,
    items: np.ndarray,
    kernel: LocalKernel,
    schema: str,
) -> DataFrame:
    """Apply the kernel to each pack together with its user vectors, solved against ``items``."""
    broadcast_items = blocks.packs.sparkSession.sparkContext.broadcast(items)

    def solve_users(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[RatingPack, np.ndarray]]:
        item_vectors = broadcast_items.value.astype(np.float64)
        gram_matrix = item_vectors.T @ item_vectors
        for batch in batches:
            for pack in RatingPack.all_in(batch):
                yield pack, step(
                    pack,
                    item_vectors[np.searchsorted(catalog, pack.others)],
                    gram_matrix,
                )

    return blocks.packs.mapInArrow(lambda batches: kernel(solve_users(batches)), schema)


def _item_sums(
    catalog: np.ndarray,
    rank: int,
    n_parts: int,
    solved: Iterable[tuple[RatingPack, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial sums of the item normal equations and the user Gram matrix.

    The item sums are split into ``n_parts`` partitions, with one output row for each.
    """
    row_idx, col_idx = np.triu_indices(rank + 1)
    terms = np.zeros((len(catalog), 1 + len(row_idx)))
    gram_matrix = np.zeros((rank, rank))
    triu_idx = (row_idx * (rank + 1) + col_idx)[:-1]
    for pack, users in solved:
        by_item = pack.transposed()
        item_idx = np.searchsorted(catalog, pack.others)
        users = users.astype(np.float64, copy=False)
        gram_matrix += users.T @ users
        terms[item_idx, 0] += by_item.sizes
        for group_idx, rows in by_item.stacks():
            augmented = np.dstack(by_item.equations(rows, users)).reshape(
                len(group_idx), -1
            )
            terms[item_idx[group_idx], 1:-1] += augmented.take(triu_idx, axis=1)
    partitions = zip(np.array_split(catalog, n_parts), np.array_split(terms, n_parts))
    for partition_id, (ids, sums) in enumerate(partitions):
        row = serialize_arrays(ids=ids, terms=sums, whole_gram=gram_matrix)
        yield row.append_column("part", pa.array([partition_id], pa.int32()))


def _solve_items(
    sums: DataFrame, step: HalfStep, rank: int, n_tasks: int
) -> np.ndarray:
    """Solve the item vectors from the partial sums and return them in ascending id order."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, gram_matrix = None, 0.0, 0.0
        for batch in filter(len, batches):
            ids = deserialize_arrays(batch["ids"], np.int32)[0]
            terms += sum(deserialize_arrays(batch["terms"], np.float64)).reshape(
                len(ids), -1
            )
            gram_matrix += sum(
                deserialize_arrays(batch["whole_gram"], np.float64)
            ).reshape(rank, rank)
        if ids is not None:
            vectors = step.finish(*unpack_terms(terms), gram_matrix)
            yield serialize_arrays(ids=ids, vectors=vectors.astype(np.float32))

    solved = (
        sums.repartitionById(n_tasks, "part")
        .mapInArrow(solve_partition, PACKED_VECTORS_SCHEMA)
        .toArrow()
    )
    ids, vectors = map(np.concatenate, zip(*decode_vector_blocks(solved, np.float32)))
    return vectors[np.argsort(ids)]


def _user_vectors(
    solved: Iterable[tuple[RatingPack, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for pack, users in solved:
        yield pa.record_batch(
            {"id": pack.ids, "features": as_lists(users.astype(np.float32))}
        )
