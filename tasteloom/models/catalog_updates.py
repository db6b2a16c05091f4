"""Warm-start ALS iterations for many users and a small catalog, after one shuffle by user.

Each user's ratings and saved vector are co-located. Each pass solves the users against the
broadcast items and immediately accumulates them into the item sums, so user vectors are only
materialized after the final pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.kernels.arrays import (
    GroupBlock,
    VectorBlock,
    as_array,
    as_lists,
    as_matrix,
    run_starts,
    sums_by_id,
)
from tasteloom.kernels.least_squares import equation_terms, solve_explicit
from tasteloom.kernels.shared import PortableBroadcast
from tasteloom.limits import Limits
from tasteloom.models.factors import FactorModel
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.matrix_rows import has_few_ids, partial_sums
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import VectorTable, map_vectors, get_column_type


class CatalogUpdate:
    """Runs warm-start ALS iterations on ``ratings``, with the same results as ``als_iteration``."""

    def __init__(self, model: FactorModel, ratings: DataFrame):
        self._model = model
        self._limits = Limits.of(ratings.sparkSession)
        self._users, self._items = (KeyProfile(ratings, key) for key in PAIR_KEYS)
        saved = model.users.rows.toDF("user_id", "features")
        self._rows = ratings.select(*PAIR_KEYS, "rating").unionByName(
            saved, allowMissingColumns=True
        )

    @property
    def applies(self) -> bool:
        """Whether items can be broadcast, users cannot, and no user is a hot key."""
        model = self._model
        return (
            not model.users.is_small
            and _expand_bounds(model.items, self._items).is_small
            and has_few_ids(self._items, model.rank, n_tasks=1)
            and self._users.hot is None
        )

    def run(self, iterations: int, reg_param: float) -> FactorModel:
        model, items = self._model, self._model.items
        n_tasks = self._limits.tasks_for(self._users.n_rows + model.users.max_rows)
        by_user = GroupedRows(self._rows, ["user_id"], n_tasks, reused=True)
        step = _UserStep(model.rank, reg_param)
        for _ in range(iterations):
            # An id that is solved once is solved in every later iteration too.
            items = model.items.updated_with(
                self._solve_items(by_user, step)
            ).materialized()
            step = replace(step, items=items.shared_block)
        users = by_user.apply(step.user_rows, self._schema("user_id"))
        return FactorModel(
            _expand_bounds(model.users, self._users).with_rows(users).materialized(),
            items,
        )

    def _solve_items(self, by_user: GroupedRows, step: _UserStep) -> VectorTable:
        schema = self._schema("item_id")
        block_rows = self._limits.task_rows // 8
        n_tasks = min(self._limits.cores, self._limits.tasks_for(self._items.n_rows))

        def sum_partition(blocks: Iterator[GroupBlock]) -> Iterator[pa.RecordBatch]:
            rating_batches = filter(len, map(step.rating_rows, blocks))
            return partial_sums(equation_terms, block_rows, rating_batches)

        partials = by_user.apply_per_task(sum_partition, n_tasks, schema)
        totals = (
            partials.repartition(n_tasks, "id")
            .mapInArrow(sums_by_id, schema)
            .toDF("id", "sums")
        )
        solve = partial(solve_explicit, reg_param=step.reg_param)
        solved = map_vectors(totals, "sums", "features", solve).drop("sums")
        return VectorTable(solved, step.rank, self._items.n_keys, self._items.key_bytes)

    def _schema(self, key: str) -> str:
        return f"id {get_column_type(self._rows, key)}, features array<double>"


def _expand_bounds(vectors: VectorTable, profile: KeyProfile) -> VectorTable:
    """Return the table with its size bounds expanded to cover every id in ``profile``."""
    id_bytes = max(vectors.id_bytes, profile.key_bytes)
    return replace(
        vectors, max_rows=vectors.max_rows + profile.n_keys, id_bytes=id_bytes
    )


@dataclass(frozen=True)
class _UserStep:
    """Solves user vectors against ``items``. Users who rated none keep their saved vectors."""

    rank: int
    reg_param: float
    items: PortableBroadcast[VectorBlock] | None = None

    def user_rows(self, users: GroupBlock) -> pa.RecordBatch:
        """Return the ``id`` and ``features`` of each user who has a vector."""
        vectors, has_vector = self._vectors(users)
        rows = pa.record_batch(
            {"id": users.heads("user_id"), "features": as_lists(vectors)}
        )
        return rows.filter(has_vector)

    def rating_rows(self, users: GroupBlock) -> pa.RecordBatch:
        """Return item ``id``, ``rating`` and user ``vector`` rows for users who have a vector."""
        vectors, has_vector = self._vectors(users)
        is_usable = (
            as_array(users.rows["features"].is_null()) & has_vector[users.owners]
        )
        rows = users.rows.select(["item_id", "rating"]).rename_columns(["id", "rating"])
        user_vectors = as_lists(vectors[users.owners[is_usable]])
        return rows.filter(is_usable).append_column("vector", user_vectors)

    def _vectors(self, users: GroupBlock) -> tuple[np.ndarray, np.ndarray]:
        saved = users.rows["features"]
        user_idx = users.owners
        n_users = len(users.starts)
        is_saved = as_array(saved.is_valid())
        vectors = np.zeros((n_users, self.rank))
        has_vector = np.zeros(n_users, dtype=bool)
        vectors[user_idx[is_saved]] = as_matrix(saved.drop_null()).reshape(
            -1, self.rank
        )
        has_vector[user_idx[is_saved]] = True
        if self.items is None:
            return vectors, has_vector

        items = self.items.value
        ratings = users.rows.select(["item_id", "rating"]).filter(~is_saved)
        item_idx = items.locate(ratings["item_id"])
        matched_user_idx = user_idx[~is_saved][item_idx >= 0]
        if len(matched_user_idx):
            matched = GroupBlock(
                ratings.filter(item_idx >= 0), run_starts(matched_user_idx)
            )
            terms = equation_terms(matched, items.matrix[item_idx[item_idx >= 0]])
            vectors[matched_user_idx[matched.starts]] = solve_explicit(
                terms, self.reg_param
            )
            has_vector[matched_user_idx] = True
        return vectors, has_vector
