"""Top-k recommendations with a per-item capacity constraint, such as limited stock or seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, zeroifnull

from tasteloom.models.factors import FactorModel
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.sequences import with_preceding_sums
from tasteloom.operators.skew import lookup_join
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items
from tasteloom.session import materialize


def allocate_items(
    model: FactorModel, capacity: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Allocate up to ``k`` distinct items per user, with at most ``capacity`` users per item.

    In each round, users fill their open slots with the top items that have capacity left, and each
    item accepts its highest-scoring candidates up to that capacity. Every round either completes
    all lists or exhausts some items. A user gets fewer than ``k`` only if all other items are full.
    """
    users = model.users.rows.withColumn("room", lit(k))
    items = model.items.rows.withColumn("room", lit(capacity))
    allocated = None
    while True:
        remaining = FactorModel(
            model.users.with_rows(users), model.items.with_rows(items)
        )
        candidates = materialize(
            recommend_items(remaining, k, seen=allocated)
            .join(_select_capacity(users, "user_id"), "user_id")
            .filter(col("rec_rank") <= col("room"))
            .select(*PAIR_KEYS, "score")
        )
        order = [desc("score"), "user_id"]
        queued = with_preceding_sums(candidates, "item_id", order, {"n_ahead": lit(1)})
        item_capacity = _select_capacity(items, "item_id")
        with_capacity = lookup_join(
            queued, item_capacity, "item_id", table_bytes=model.items.n_bytes
        )
        accepted = materialize(
            with_capacity.filter("n_ahead < room").select(candidates.columns)
        )
        allocated = accepted if allocated is None else allocated.union(accepted)
        if accepted.count() == candidates.count():
            break
        users = _deduct_capacity(users, accepted, "user_id")
        items = _deduct_capacity(items, accepted, "item_id")
    ranked = top_k_per_group(
        allocated, ["user_id"], [desc("score"), "item_id"], k, "rec_rank"
    )
    return ranked.select("user_id", "rec_rank", "item_id", "score")


def _select_capacity(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(col("id").alias(key), "room")


def _deduct_capacity(factors: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """Subtract the accepted pairs and return the users or items with remaining capacity."""
    accepted_counts = accepted.groupBy(col(key).alias("id")).count()
    remaining_capacity = (col("room") - zeroifnull("count")).alias("room")
    updated = factors.join(accepted_counts, "id", "left").select(
        "id", "features", remaining_capacity
    )
    return materialize(updated.filter("room > 0"))
