"""Incrementally update user vectors from the rating stream, with the item vectors held fixed."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    zeroifnull,
    zip_with,
)

from tasteloom.kernels.arrays import GroupBlock, as_lists
from tasteloom.kernels.least_squares import equation_terms, solve_explicit
from tasteloom.limits import Limits
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.matrix_rows import MatrixRows
from tasteloom.operators.ratings import PAIR_KEYS, filter_valid_rows
from tasteloom.operators.skew import lookup_join
from tasteloom.operators.vector_table import VectorTable, map_vectors
from tasteloom.session import materialize
from tasteloom.streaming.job import FirstDeliveryJob


class LiveUserFactors(FirstDeliveryJob):
    """Maintains each user's least-squares vector over all of their events so far.

    Alongside the vector, the table stores the user's raw events while that is more compact, then
    switches to the aggregated terms of their normal equations. Each batch updates this state and
    solves again, so per-user state is bounded and old events are never re-read from the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        items: VectorTable,
        reg_param: float = 0.1,
    ):
        super().__init__(spark, base_path)
        self._items = items
        self._solve = partial(solve_explicit, reg_param=reg_param)
        self._most_listed = (items.rank + 1) * (items.rank + 2) // 4
        self._listing = (
            "id bigint, features array<double>, n_events bigint, "
            f"item_ids array<{items.id_type}>, ratings array<double>"
        )
        self.users = self.table(
            "users", f"{self._listing}, terms array<double>", ["id"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_rows(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        known_item_events = self._items.flag(batch, "item_id", "known").filter("known")
        dtypes = {
            "user_id": "bigint",
            "item_id": self._items.id_type,
            "rating": "double",
        }
        new_events = known_item_events.select(
            *(col(name).cast(dtype) for name, dtype in dtypes.items())
        )
        counts = materialize(new_events.groupBy(col("user_id").alias("id")).count())
        stored = self.users.read_keys(counts).drop("features")
        n_events = col("count") + zeroifnull("n_events")
        is_aggregated = col("terms").isNotNull() | (n_events > self._most_listed)
        affected_users = materialize(
            counts.join(stored, "id", "left").withColumn("summed", is_aggregated)
        )

        stored_events = affected_users.select(
            "id", inline(arrays_zip("item_ids", "ratings"))
        )
        user_flags = affected_users.filter("summed").select(
            col("id").alias("user_id"), "summed"
        )
        events = materialize(
            lookup_join(new_events.union(stored_events), user_flags, "user_id", "left")
        )
        raw_state = self._with_lists(events.filter(col("summed").isNull()))
        aggregated_state = self._with_terms(
            events.filter("summed"), affected_users.filter("summed")
        )
        self.users.write(
            raw_state.unionByName(aggregated_state, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.users.read().select("id", "features", "n_events")

    def _with_lists(self, events: DataFrame) -> DataFrame:
        solve = self._solve

        def solve_block(users: GroupBlock, vectors: np.ndarray) -> pa.RecordBatch:
            split_by_user = partial(
                pa.ListArray.from_arrays, np.append(users.starts, len(vectors))
            )
            return pa.record_batch(
                {
                    "id": users.heads("user_id"),
                    "features": as_lists(solve(equation_terms(users, vectors))),
                    "n_events": users.sizes,
                    "item_ids": split_by_user(users.rows["item_id"]),
                    "ratings": split_by_user(users.rows["rating"]),
                }
            )

        n_tasks = Limits.of(self.spark).tasks_for(events.count())
        groups = GroupedRows(events.select(*PAIR_KEYS, "rating"), ["user_id"], n_tasks)
        return groups.apply_with_vectors(
            self._items, "item_id", solve_block, self._listing
        )

    def _with_terms(self, events: DataFrame, users: DataFrame) -> DataFrame:
        increments = MatrixRows(events, "user_id").equation_terms(self._items)
        stored = users.select("id", col("terms").alias("stored"))
        terms = coalesce(
            zip_with("terms", "stored", lambda new, old: new + old), "terms"
        )
        totals = increments.join(stored, "id", "left").select(
            "id", terms.alias("terms")
        )
        factors = map_vectors(totals, "terms", "features", self._solve)
        return factors.withColumn("n_events", get("terms", 0).cast("long"))
