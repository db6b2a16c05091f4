"""Association rules of the form "users who like this itemset also like that item"."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from tasteloom.operators.skew import lookup_join
from tasteloom.session import materialize


def mine_association_rules(
    likes: DataFrame,
    min_users: int = 10,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine all rules from a sorted antecedent ``liked`` of any size to a consequent ``item_id``.

    ``likes`` must be distinct. ``n_users`` counts the users who like both sides, and must reach
    ``min_users`` and the fraction ``min_support`` of all users. Baskets only include items with
    that much support. The number of such items is at most the mean basket size divided by
    ``min_support``, which bounds the basket size even for a user who likes everything.
    """
    n_users = max(likes.select("user_id").distinct().count(), 1)
    min_count = max(min_users, math.ceil(min_support * n_users))
    frequent_items = (
        likes.groupBy("item_id")
        .count()
        .filter(col("count") >= min_count)
        .select("item_id")
    )
    baskets = materialize(
        lookup_join(likes, frequent_items, "item_id")
        .groupBy("user_id")
        .agg(collect_set("item_id").alias("items"))
    )
    # Spark rounds the support up to a basket count, so subtract 0.5 to avoid overshooting it.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
    freq_itemsets = fp_growth.fit(baskets).freqItemsets
    itemsets = materialize(
        freq_itemsets.select(sort_array("items"), "freq").toDF("items", "n_users")
    )

    rules = itemsets.withColumn("item_id", explode("items")).select(
        array_remove("items", col("item_id")).alias("liked"), "item_id", "n_users"
    )
    item_counts = rules.filter(size("liked") == 0).select(
        "item_id", col("n_users").alias("n_fans")
    )
    with_antecedent_counts = rules.join(itemsets.toDF("liked", "n_liking"), "liked")
    rule_counts = lookup_join(with_antecedent_counts, item_counts, "item_id")
    confidence = col("n_users") / col("n_liking")
    return rule_counts.filter(confidence >= min_confidence).select(
        "liked",
        "item_id",
        "n_users",
        confidence.alias("confidence"),
        (confidence / (col("n_fans") / n_users)).alias("lift"),
    )
