"""Top-k vector search where one side is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tasteloom.functions.vectors import tie_key
from tasteloom.kernels.arrays import VectorBlock, as_lists
from tasteloom.kernels.cells import CellMatcher
from tasteloom.kernels.shared import PortableBroadcast
from tasteloom.kernels.top_k import Matcher, Ranking, merge_top_k, with_score_thresholds
from tasteloom.limits import Limits
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import create_small_df

# Scoring this many pairs costs about as much as aggregating one row.
_PAIRS_PER_ROW = 100


def build_match_schema(queries: VectorTable, candidates: VectorTable) -> str:
    query_type = queries.id_type
    match_type = candidates.id_type
    return f"query_id {query_type}, match_rank int, match_id {match_type}, score double"


def create_empty_matches(queries: VectorTable, candidates: VectorTable) -> DataFrame:
    return create_small_df(
        queries.rows.sparkSession, [], build_match_schema(queries, candidates)
    )


def merge_matches(matches: DataFrame, ranking: Ranking) -> DataFrame:
    """Merge partial results from disjoint candidate sets into the top k matches per query."""
    sort_key = (
        col("score") if ranking.decimals is None else tie_key("score", ranking.decimals)
    )
    return top_k_per_group(
        matches, ["query_id"], [sort_key.desc(), "match_id"], ranking.k, "match_rank"
    )


def _estimate_scoring_tasks(vectors: VectorTable, pairs_per_vector: int) -> int:
    """Estimate the task count from the scoring cost, which input size greatly understates."""
    limits = Limits.of(vectors.rows.sparkSession)
    return limits.tasks_for(vectors.max_rows, pairs_per_vector / _PAIRS_PER_ROW)


def scan_queries(
    queries: VectorTable,
    candidates: VectorTable,
    matcher: Matcher | CellMatcher,
    excluded_pairs: DataFrame | None,
) -> DataFrame:
    """Broadcast a matcher over a small candidate set and compute each query's top k in one task."""
    broadcast_matcher = PortableBroadcast(queries.rows.sparkSession, matcher)
    rows = queries.rows
    if excluded_pairs is not None:
        # Each exclusion set is bounded by the candidate set, whose size has already been checked.
        exclusion_sets = (
            candidates.flag(excluded_pairs, "match_id", "known")
            .filter("known")
            .groupBy(col("query_id").alias("id"))
            .agg(collect_set("match_id").alias("barred"))
        )
        rows = rows.join(exclusion_sets, "id", "left")

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_matcher.value.match, batches)

    repartitioned = rows.repartition(
        _estimate_scoring_tasks(queries, candidates.max_rows), "id"
    )
    return repartitioned.mapInArrow(
        match_batches, build_match_schema(queries, candidates)
    )


def scan_candidates(
    broadcast_queries: PortableBroadcast[VectorBlock],
    queries: VectorTable,
    candidates: VectorTable,
    ranking: Ranking,
) -> DataFrame:
    """Rank each partition's candidates against a broadcast query block, then merge the results."""
    n_queries = len(broadcast_queries.value.ids)
    if not n_queries:
        return create_empty_matches(queries, candidates)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = broadcast_queries.value
        query_batch = pa.record_batch(
            {"id": block.ids, "features": as_lists(block.matrix)}
        )
        top_k: list[pa.RecordBatch] = []
        for batch in batches:
            queries_with_thresholds = (
                with_score_thresholds(query_batch, *top_k, ranking.k)
                if top_k
                else query_batch
            )
            matches = Matcher(VectorBlock(batch), ranking).match(
                queries_with_thresholds
            )
            top_k = [merge_top_k([*top_k, matches], ranking)]
        yield from top_k

    rows = candidates.rows
    if n_queries > _PAIRS_PER_ROW:
        rows = rows.repartition(_estimate_scoring_tasks(candidates, n_queries), "id")
    return merge_matches(
        rows.mapInArrow(match_batches, build_match_schema(queries, candidates)), ranking
    )
