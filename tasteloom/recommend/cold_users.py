"""Cold-start recommendations: top-rated unseen items for users missing from the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tasteloom.functions.vectors import tie_key
from tasteloom.models.baselines import fit_item_means
from tasteloom.operators.ordering import top_k_per_group, with_position
from tasteloom.operators.skew import lookup_join, estimate_table_bytes
from tasteloom.recommend.lists import DEFAULT_TOP_K

# Scan the item ranking in pages of this many positions to bound array sizes.
_PAGE_SIZE = 256


def recommend_best_rated(
    users: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K, damping: float = 10.0
) -> DataFrame:
    """Return the top unrated items by damped mean for each distinct ``user_id`` in ``users``.

    ``ratings`` must have one row per user-item pair. All users share one global item ranking, and
    a user with n ratings needs only its first n + k positions, so the cost is linear in the ratings.
    """
    means = fit_item_means(ratings, damping).items
    ranking = with_position(means, [tie_key("item_mean").desc(), "item_id"], "place")
    ranking_bytes = estimate_table_bytes(ranking)

    rated = (
        lookup_join(ratings, ranking, "item_id", table_bytes=ranking_bytes)
        .groupBy("user_id", (col("place") - col("place") % _PAGE_SIZE).alias("page"))
        .agg(collect_list("place").alias("taken"))
    )
    depths = users.join(ratings.groupBy("user_id").count(), "user_id", "left").select(
        "user_id", (zeroifnull("count") + k - 1).alias("last_place")
    )
    pages = depths.withColumn(
        "page", explode(sequence(lit(0), "last_place", lit(_PAGE_SIZE)))
    )
    positions = sequence("page", least("last_place", col("page") + _PAGE_SIZE - 1))
    unrated = F.slice(coalesce(array_except(positions, "taken"), positions), 1, k)
    candidates = pages.join(rated, ["user_id", "page"], "left").withColumn(
        "place", explode(unrated)
    )

    top_k = top_k_per_group(
        candidates.select("user_id", "place"), ["user_id"], ["place"], k, "rec_rank"
    )
    return lookup_join(top_k, ranking, "place", table_bytes=ranking_bytes).select(
        "user_id", "rec_rank", "item_id", col("item_mean").alias("score")
    )
