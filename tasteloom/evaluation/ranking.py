"""Ranking metrics, which measure item ordering rather than rating prediction error."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, expr, least, lit, log2, when

from tasteloom.functions.times import utc_midnight
from tasteloom.models.factors import FactorModel
from tasteloom.operators.ordered_pairs import count_concordant_pairs
from tasteloom.operators.ratings import MIN_LIKED_RATING, PAIR_KEYS
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items
from tasteloom.session import materialize


def ranking_metrics(
    model: FactorModel, events: DataFrame, cutoff: date, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute per-user precision, recall, reciprocal rank and NDCG at ``k``.

    Relevant items are those the user liked on or after ``cutoff``. Items rated earlier are neither
    recommended nor relevant. Users with no factor vector or no relevant items are omitted.
    """
    pairs = materialize(
        events.filter(col("rated_at").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.min("rated_at") < utc_midnight(cutoff)).alias("is_seen"),
            (F.max("rating") >= MIN_LIKED_RATING).alias("is_liked"),
        )
    )
    relevant = pairs.filter(col("is_liked") & ~col("is_seen"))
    counts = relevant.groupBy(col("user_id").alias("id")).agg(
        count("*").alias("n_relevant")
    )
    eval_users = model.users.rows.join(counts, "id")

    eval_model = FactorModel(model.users.with_rows(eval_users), model.items)
    hits = (
        recommend_items(eval_model, k, seen=pairs.filter("is_seen"))
        .join(relevant, PAIR_KEYS, "left_semi")
        .groupBy(col("user_id").alias("id"))
        .agg(
            count("*").alias("n_hits"),
            (1 / F.min("rec_rank")).alias("reciprocal_rank"),
            F.sum(1 / log2(col("rec_rank") + 1)).alias("gain"),
        )
    )
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_relevant", lit(k)).cast("int"))
    return (
        eval_users.join(hits, "id", "left")
        .fillna(0, ["n_hits", "reciprocal_rank", "gain"])
        .select(
            col("id").alias("user_id"),
            "n_relevant",
            "n_hits",
            (col("n_hits") / k).alias(f"precision_at_{k}"),
            (col("n_hits") / col("n_relevant")).alias(f"recall_at_{k}"),
            "reciprocal_rank",
            (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def rank_agreement(model: FactorModel, matrix: DataFrame) -> DataFrame:
    """Compute each user's concordance index over item pairs with different ratings.

    ``matrix`` must have one rating per user-item pair. Tied predictions count as half concordant.
    """
    scored = materialize(
        model.predict_known(matrix).select("user_id", "rating", "prediction")
    )
    tie_keys = [[], ["rating"], ["prediction"], ["rating", "prediction"]]
    pair_counts = scored.groupingSets(
        [["user_id", *keys] for keys in tie_keys], *scored.columns
    ).agg(expr("count(*) * (count(*) - 1) div 2").alias("n"))

    def count_comparable_pairs(condition: Column) -> Column:
        """Count pairs in groups matching ``condition``, excluding pairs with tied ratings."""
        sign = when(col("rating").isNull(), 1).otherwise(-1)
        return F.sum(when(condition, sign * col("n")))

    totals = pair_counts.groupBy("user_id").agg(
        count_comparable_pairs(col("prediction").isNull()).alias("n_pairs"),
        count_comparable_pairs(col("prediction").isNotNull()).alias("n_tied"),
    )
    agreement = (col("n_concordant") + col("n_tied") / 2) / col("n_pairs")
    return (
        totals.filter(col("n_pairs") > 0)
        .join(
            count_concordant_pairs(scored, "user_id", "prediction", "rating"), "user_id"
        )
        .select(
            "user_id", "n_pairs", "n_concordant", "n_tied", agreement.alias("agreement")
        )
    )
