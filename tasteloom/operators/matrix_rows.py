"""The rating matrix grouped by user or item, for reducing each id's ratings to a vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteloom.functions.draws import random_vector
from tasteloom.kernels.arrays import (
    GroupBlock,
    as_array,
    as_lists,
    as_matrix,
    row_blocks,
    run_starts,
    sums_by_id,
)
from tasteloom.kernels.least_squares import (
    equation_terms,
    solve_explicit,
    solve_implicit,
)
from tasteloom.limits import Limits
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import (
    VectorTable,
    compute_gram_matrix,
    map_vectors,
    sum_vectors,
    get_column_type,
)
from tasteloom.session import map_concurrently

SummarizeFn = Callable[[GroupBlock, np.ndarray], np.ndarray]
FinalizeFn = Callable[[np.ndarray], np.ndarray]

_OTHER_SIDE = {"user_id": "item_id", "item_id": "user_id"}
_MAX_TASK_SUMS = 2**23


class MatrixRows:
    """Ratings grouped by ``side``, which is ``user_id`` or ``item_id``.

    Each operation aggregates an id's ratings with the other side's vectors. A non-skewed id is
    summed and finalized in one task. A hot id is salted across shards and its partial sums are
    merged before finalizing, which gives the same result without sending all its rows to one task.

    When there are few ids with many ratings each, such as a small catalog, all ids are
    pre-aggregated map-side after the vector join. This avoids shuffling a vector per rating.
    """

    def __init__(self, ratings: DataFrame, side: str, reused: bool = False):
        rows = ratings.select(
            col(side).alias("id"), col(_OTHER_SIDE[side]).alias("other_id"), "rating"
        )
        self._rows, self._ids = rows, rows.select("id")
        self.profile = KeyProfile(rows, "id")
        self._n_tasks = n_tasks = Limits.of(rows.sparkSession).tasks_for(
            self.profile.n_rows
        )
        if self.profile.hot is None:
            self._ordinary = GroupedRows(rows, ["id"], n_tasks, reused)
            self._hot = None
        else:
            salted = self.profile.salted(rows, "shard")
            self._ordinary = GroupedRows(
                salted.filter(col("shard") == 0), ["id"], n_tasks, reused
            )
            self._hot = GroupedRows(
                salted.filter(col("shard") > 0), ["id", "shard"], n_tasks, reused
            )

    def random_vectors(self, rank: int, seed: int) -> VectorTable:
        """Return a random initial vector for each id."""
        features = random_vector(f"start:{seed}", "id", rank)
        return self._table(self._ids.distinct().withColumn("features", features), rank)

    def solve(self, fixed: VectorTable, reg_param: float) -> VectorTable:
        """Run an ALS half-step: solve for each id's vector with the other side held ``fixed``."""
        solve = partial(solve_explicit, reg_param=reg_param)
        return self._table(self._reduce(fixed, equation_terms, solve), fixed.rank)

    def solve_implicit(
        self, fixed: VectorTable, reg_param: float, alpha: float
    ) -> VectorTable:
        """Run an implicit-feedback ALS half-step. Expects distinct pairs with a rating of 1."""
        gram_matrix = compute_gram_matrix(fixed.rows, "features", fixed.rank)
        solve = partial(
            solve_implicit, reg_param=reg_param, alpha=alpha, whole_gram=gram_matrix
        )
        return self._table(self._reduce(fixed, equation_terms, solve), fixed.rank)

    def equation_terms(self, fixed: VectorTable) -> DataFrame:
        """Return the normal-equation ``terms`` for each ``id``, for later aggregation."""
        return self._reduce(fixed, equation_terms, _identity).toDF("id", "terms")

    def multiply(self, vectors: VectorTable) -> VectorTable:
        """Compute the matrix product: each id's rating-weighted sum of the other side's vectors."""
        return self._table(
            self._reduce(vectors, _compute_weighted_sums, _identity), vectors.rank
        )

    def _reduce(
        self, vectors: VectorTable, summarize: SummarizeFn, finalize: FinalizeFn
    ) -> DataFrame:
        schema = f"id {get_column_type(self._ids, 'id')}, features array<double>"
        if not vectors.is_small and has_few_ids(
            self.profile, vectors.rank, self._n_tasks
        ):
            totals = self._sum_in_parts(vectors, summarize, schema).toDF("id", "sums")
            return map_vectors(totals, "sums", "features", finalize).drop("sums")

        def aggregate_groups(groups: GroupedRows, transform: FinalizeFn) -> DataFrame:
            def kernel(block: GroupBlock, matrix: np.ndarray) -> pa.RecordBatch:
                features = as_lists(transform(summarize(block, matrix)))
                return pa.record_batch({"id": block.heads("id"), "features": features})

            return groups.apply_with_vectors(vectors, "other_id", kernel, schema)

        non_skewed = aggregate_groups(self._ordinary, finalize)
        if self._hot is None:
            return non_skewed
        totals = sum_vectors(
            aggregate_groups(self._hot, _identity), "id", "features"
        ).toDF("id", "sums")
        return non_skewed.union(
            map_vectors(totals, "sums", "features", finalize).drop("sums")
        )

    def _sum_in_parts(
        self, vectors: VectorTable, summarize: SummarizeFn, schema: str
    ) -> DataFrame:
        block_rows = Limits.of(self._rows.sparkSession).task_rows // 8
        sum_partition = partial(partial_sums, summarize, block_rows)
        profile = KeyProfile.shared(self._rows, "other_id")
        return (
            vectors.join_to(self._rows, "other_id", "vector", profile=profile)
            .mapInArrow(sum_partition, schema)
            .repartition(self._n_tasks, "id")
            .mapInArrow(sums_by_id, schema)
        )

    def _table(self, rows: DataFrame, rank: int) -> VectorTable:
        return VectorTable(rows, rank, self.profile.n_keys, self.profile.key_bytes)


def both_sides(ratings: DataFrame, reused: bool = True) -> list[MatrixRows]:
    """Group the ratings by user and by item, for jobs that alternate between the two."""
    group_by_side = partial(MatrixRows, ratings, reused=reused)
    return list(
        map_concurrently(ratings.sparkSession, group_by_side, ("user_id", "item_id"))
    )


def has_few_ids(profile: KeyProfile, rank: int, n_tasks: int) -> bool:
    """Return whether the sums for all ids fit in one task and are no larger than its input vectors."""
    n_elements = profile.n_keys * rank**2 / 2
    return n_elements <= min(_MAX_TASK_SUMS, rank * profile.n_rows / n_tasks)


def partial_sums(
    summarize: SummarizeFn, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute per-id sums over a partition's unsorted rows of ``id``, ``rating`` and ``vector``."""

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.sort_by("id")
        block = GroupBlock(rows, run_starts(as_array(rows["id"])))
        sums = summarize(block, as_matrix(rows["vector"]))
        return pa.record_batch({"id": block.heads("id"), "features": as_lists(sums)})

    return sums_by_id(map(summarize_batch, row_blocks(batches, block_rows)))


def _compute_weighted_sums(groups: GroupBlock, vectors: np.ndarray) -> np.ndarray:
    return np.add.reduceat(groups["rating"][:, None] * vectors, groups.starts)


def _identity(sums: np.ndarray) -> np.ndarray:
    return sums
