"""Diversity-aware reranking of top-k recommendations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.functions.vectors import TIE_DECIMALS
from tasteloom.kernels.arrays import GroupBlock
from tasteloom.kernels.diversity import pick_diverse
from tasteloom.limits import Limits
from tasteloom.models.factors import FactorModel
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.search import Ranking
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items


def recommend_diverse_items(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    pool_size: int = 50,
    penalty: float = 2.0,
) -> DataFrame:
    """Select ``k`` of each user's top ``pool_size`` items by maximal marginal relevance (MMR).

    Each step greedily maximizes the score minus ``penalty`` times the highest cosine similarity
    to an already selected item. The returned ``score`` does not include the penalty.
    """
    candidates = recommend_items(model, pool_size)
    ranking = Ranking(k, TIE_DECIMALS)

    def rerank(block: GroupBlock, vectors: np.ndarray) -> pa.RecordBatch:
        # Every user has the same number of candidates, so the row indices form a matrix.
        indices = np.lexsort((block["item_id"], block.owners)).reshape(
            len(block.starts), -1
        )
        positions = pick_diverse(
            block["score"][indices], vectors[indices], ranking, penalty
        )
        selected = block.rows.take(
            np.take_along_axis(indices, positions, axis=1).ravel()
        )
        ranks = np.tile(
            np.arange(1, positions.shape[1] + 1, dtype=np.int32), len(positions)
        )
        return selected.select(["user_id", "item_id", "score"]).add_column(
            1, "rec_rank", ranks
        )

    n_tasks = Limits.of(candidates.sparkSession).tasks_for(
        model.users.max_rows * pool_size
    )
    # Joining a large item table reads the candidates twice, and they are expensive to recompute.
    groups = GroupedRows(
        candidates, ["user_id"], n_tasks, reused=not model.items.is_small
    )
    return groups.apply_with_vectors(
        model.items, "item_id", rerank, candidates.schema.toDDL()
    )
