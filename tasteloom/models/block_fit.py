"""Blocked ALS for large user and item sets, exchanging vectors between a few rating blocks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tasteloom.kernels.packs import HalfStep
from tasteloom.models.als_input import AlsInput, FactorInitializer
from tasteloom.operators.rating_blocks import unpack_vectors
from tasteloom.operators.replicated_blocks import can_replicate
from tasteloom.session import materialize

# Truncating the lineage this often keeps plans short and lets Spark clean up earlier shuffles.
_ITERATIONS_PER_CHECKPOINT = 2


def fit_in_blocks(
    als_input: AlsInput,
    start: FactorInitializer,
    step: HalfStep,
    rank: int,
    snapshot_iters: Sequence[int],
) -> dict[int, tuple[DataFrame, ...]]:
    """Return user and item vectors, with encoded ids, after each iteration in ``snapshot_iters``.

    As in Spark's ALS, vectors are solved in double precision and transferred in single precision.
    If a side's vectors fit in one block, they are stored once and shared by all blocks; otherwise
    they are routed to the blocks that need them.
    """
    snapshots, vector_bytes = {}, 4 * rank
    replicated = can_replicate(als_input.larger_side, vector_bytes)

    def materialize_if_needed(vectors: DataFrame) -> DataFrame:
        return vectors if replicated else materialize(vectors)

    with als_input.in_blocks(vector_bytes, replicated) as (by_user, by_item):
        users = by_user.pack_vectors(start(by_user.own_ids()), np.float32)
        for iteration in range(1, max(snapshot_iters) + 1):
            items = by_item.apply(users, step, np.float32)
            items = (
                materialize_if_needed(items) if iteration in snapshot_iters else items
            )
            users = by_user.apply(items, step, np.float32)
            if (
                iteration in snapshot_iters
                or iteration % _ITERATIONS_PER_CHECKPOINT == 0
            ):
                users = materialize_if_needed(users)
            if iteration in snapshot_iters:
                sides = (unpack_vectors(side, np.float32) for side in (users, items))
                snapshots[iteration] = tuple(map(materialize, sides))
    return snapshots
