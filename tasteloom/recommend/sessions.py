"""Session-based next-item recommendations for when only a visitor's last item is known."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from tasteloom.functions.times import is_later_than
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import EVENT_ORDER, PAIR_KEYS
from tasteloom.operators.sequences import with_previous_row
from tasteloom.recommend.lists import DEFAULT_TOP_K
from tasteloom.session import materialize


def rank_next_items(
    events: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_gap: timedelta = timedelta(minutes=30),
    min_users: int = 3,
) -> DataFrame:
    """Rank each item's successors by how many users transitioned to them within ``max_gap``.

    A transition is two consecutive events by one user on different items. ``share`` is the
    successor's fraction of all transitions from the item. Events are deduplicated, and rating
    values are ignored.
    """
    deduplicated = materialize(
        events.select(*PAIR_KEYS, *EVENT_ORDER).dropna().distinct()
    )
    transitions = materialize(
        with_previous_row(deduplicated, "user_id", EVENT_ORDER, "before")
        .filter(~is_later_than("rated_at", "before.rated_at", max_gap))
        .select("user_id", "before.item_id", col("item_id").alias("next_item_id"))
        .filter(col("item_id") != col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(count_distinct("user_id").alias("n_users"), count("*").alias("n_moves"))
    )
    totals = transitions.groupBy("item_id").agg(F.sum("n_moves").alias("total"))
    frequent = transitions.filter(col("n_users") >= min_users)
    order = [desc("n_users"), "next_item_id"]
    top_k = top_k_per_group(frequent, ["item_id"], order, k, "rec_rank").join(
        totals, "item_id"
    )
    share = (col("n_moves") / col("total")).alias("share")
    return top_k.select(
        "item_id", "rec_rank", "next_item_id", "n_users", "n_moves", share
    )
