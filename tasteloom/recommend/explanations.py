"""'Because you liked' explanations for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from tasteloom.functions.vectors import dot, tie_key
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import materialize


def explain_lists(recs: DataFrame, likes: DataFrame, items: VectorTable) -> DataFrame:
    """Add ``because_item_id``: the user's most similar liked item, excluding the item itself.

    ``likes`` must be distinct user-item pairs. The id and its cosine ``similarity`` are null if the
    user likes no comparable item. Each like is compared only with that user's recommendations.
    """
    recs = materialize(recs)
    likes = materialize(likes.select(*PAIR_KEYS))
    unit_vectors = items.directions()
    recs_by_user = (
        unit_vectors.join_to(recs, "item_id", "listed_vector")
        .groupBy("user_id")
        .agg(collect_list(struct("item_id", "listed_vector")).alias("listed"))
    )
    liked_items = likes.toDF("user_id", "because_item_id")
    liked_vectors = unit_vectors.join_to(liked_items, "because_item_id", "vector")
    cosine = dot("vector", "listed_vector", items.rank)
    similarities = (
        KeyProfile(likes, "user_id")
        .join(liked_vectors, recs_by_user)
        .select("user_id", "because_item_id", "vector", inline("listed"))
        .filter(col("because_item_id") != col("item_id"))
        .select(*PAIR_KEYS, "because_item_id", cosine.alias("similarity"))
    )
    order = [tie_key("similarity").desc(), "because_item_id"]
    closest = top_k_per_group(similarities, PAIR_KEYS, order, 1, "reason_rank")
    return recs.join(closest, PAIR_KEYS, "left").select(
        *recs.columns, "because_item_id", "similarity"
    )
