"""Implicit-feedback recommendations from which items users rated, ignoring the rating values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tasteloom.models.als import Als
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items
from tasteloom.session import materialize

# Tuned on third-quarter hits after training on the first half of the year; no later data was used.
IMPLICIT_ALS = Als(rank=8, iterations=10, reg_param=0.1, implicit_alpha=1.0)


def recommend_next_items(
    history: DataFrame, k: int = DEFAULT_TOP_K, trainer: Als = IMPLICIT_ALS
) -> DataFrame:
    """Return the unseen items that each user in ``history`` is most likely to interact with."""
    interactions = materialize(
        history.select(*PAIR_KEYS).distinct().withColumn("rating", lit(1.0))
    )
    return recommend_items(trainer(interactions), k, seen=interactions)
