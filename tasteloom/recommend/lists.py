"""Top-k recommendations from a factor model. Ties are always broken by ascending id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tasteloom.functions.vectors import TIE_DECIMALS
from tasteloom.models.factors import FactorModel
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.search import Ranking, top_matches
from tasteloom.operators.vector_table import VectorTable

DEFAULT_TOP_K = 10


def recommend_items(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return the top ``k`` items for each user, excluding the user-item pairs in ``seen``.

    A ``recall`` below 1 allows approximate search at that recall, which skips scoring most pairs.
    """
    excluded = (
        None if seen is None else seen.select(*PAIR_KEYS).toDF("query_id", "match_id")
    )
    matches = top_matches(model.users, model.items, Ranking(k), excluded, recall)
    return matches.toDF("user_id", "rec_rank", "item_id", "score")


def recommend_users(
    model: FactorModel, k: int = DEFAULT_TOP_K, recall: float = 1.0
) -> DataFrame:
    """Return the top ``k`` users for each item."""
    matches = top_matches(model.items, model.users, Ranking(k), recall=recall)
    return matches.toDF("item_id", "rec_rank", "user_id", "score")


def most_similar(
    vectors: VectorTable,
    k: int = DEFAULT_TOP_K,
    recall: float = 1.0,
    decimals: int | None = TIE_DECIMALS,
) -> DataFrame:
    """Return each vector's nearest neighbors by cosine similarity, excluding itself.

    Similarities are compared to ``decimals`` decimal places. Zero vectors have no neighbors.
    """
    unit_vectors = vectors.directions()
    ranking = Ranking(k, decimals, skip_self=True)
    matches = top_matches(unit_vectors, unit_vectors, ranking, recall=recall)
    return matches.toDF("id", "sim_rank", "neighbor_id", "similarity")
