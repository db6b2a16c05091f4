"""Top-k maximum inner product search between query and candidate vectors.

Pairs are scored only through matrix products, and each block emits at most ``k`` matches per
query. Results have the columns ``query_id, match_rank, match_id, score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tasteloom.kernels.top_k import Matcher, Ranking
from tasteloom.operators.search.cell_index import CellIndex
from tasteloom.operators.search.scans import (
    create_empty_matches,
    scan_candidates,
    scan_queries,
)
from tasteloom.operators.vector_table import VectorTable

__all__ = ["Ranking", "top_matches"]


def top_matches(
    queries: VectorTable,
    candidates: VectorTable,
    ranking: Ranking,
    barred: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return the top-k matches per query, excluding the ``query_id, match_id`` pairs in ``barred``.

    If one side is small enough, it is broadcast and the other is scanned. If both are large, the
    candidates are indexed, and each query probes the cells that could improve its top k.

    With ``recall`` below 1, the search is approximate and also skips cells that are unlikely to
    contribute. Result lists remain full and scores exact, and roughly that fraction or more of
    the matches belong to the true top k.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, not {recall}")
    if not queries.max_rows or not candidates.max_rows:
        return create_empty_matches(queries, candidates)
    # For similar sizes, prefer broadcasting the candidates, which avoids merging partial results.
    prefer_query_broadcast = (
        not candidates.is_small or 8 * queries.max_rows < candidates.max_rows
    )
    if recall == 1 and queries.is_small and prefer_query_broadcast and barred is None:
        return scan_candidates(queries.shared_block, queries, candidates, ranking)
    if recall == 1 and candidates.is_small:
        return scan_queries(
            queries, candidates, Matcher(candidates.block, ranking), barred
        )
    index = CellIndex(candidates, ranking, keep_all_copies=barred is not None)
    return index.search(queries, barred, recall)
