"""Top-k dot product search between a block of query vectors and a block of candidates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.kernels.arrays import VectorBlock, as_array, as_matrix, positions_in_runs

# Batch sizes for one matrix multiplication, chosen to fit in the CPU cache.
_SCORES_PER_BATCH = 2**18
_CANDIDATES_PER_BATCH = 4096

# Tolerance well above the relative rounding error of a dot product.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class Ranking:
    """Settings for selecting the top ``k`` matches per query. Ties are broken by lowest id.

    Scores that are equal when rounded to ``decimals`` places count as tied. ``skip_self``
    excludes the candidate with the same id as the query.
    """

    k: int
    decimals: int | None = None
    skip_self: bool = False

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"A ranking needs at least one place, not {self.k}")

    @property
    def tie_width(self) -> float:
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def key(self, scores: np.ndarray) -> np.ndarray:
        return (
            scores if self.decimals is None else np.rint(scores * 10.0**self.decimals)
        )


class Matcher:
    """Ranks one block of candidates for any number of query batches.

    A matrix multiplication shortlists candidates. Its rounding error depends on a vector's position
    in the block, so the shortlist is rescored in a fixed summation order to make equal vectors tie.
    """

    def __init__(self, candidates: VectorBlock, ranking: Ranking):
        self._candidates = candidates
        self._ranking = ranking
        self._longest = np.linalg.norm(candidates.matrix, axis=1).max(initial=0.0)
        self._earlier_copies = _earlier_copies(candidates.matrix)

    def match(self, queries: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        """Return ``query_id, match_rank, match_id, score`` rows for a batch of ``id, features``.

        Two more input columns are optional: ``barred`` lists candidate ids to exclude for the
        query, and ``floor`` is a known lower bound on its k-th score, used for pruning.
        """
        table = pa.table(queries)
        step = _SCORES_PER_BATCH // np.clip(
            len(self._candidates.ids), 1, _CANDIDATES_PER_BATCH
        )
        batches = [
            self._match_few(table.slice(i, step))
            for i in range(0, len(table) or 1, step)
        ]
        return pa.concat_batches(batches)

    def _match_few(self, queries: pa.Table) -> pa.RecordBatch:
        k = self._ranking.k
        matrix = self._candidates.matrix
        vectors = as_matrix(queries["features"])
        excluded_rows, excluded_columns = self._barred(queries)
        # A query needs at most this many candidates from any group that is guaranteed to tie.
        max_ties = k + np.bincount(excluded_rows, minlength=len(vectors))
        is_zero = ~vectors.any(axis=1)
        margin = _ROUNDING_MARGIN * np.linalg.norm(vectors, axis=1) * self._longest
        margin += self._ranking.tie_width
        cutoff = np.full(len(vectors), np.finfo(float).min / 2)
        if "floor" in queries.schema.names:
            cutoff = np.fmax(cutoff, as_array(queries["floor"]))

        rows = np.empty(0, int)
        columns = np.empty(0, int)
        scores = np.empty(0)
        for start in range(
            0, len(matrix) if len(vectors) else 0, _CANDIDATES_PER_BATCH
        ):
            approx_scores = vectors @ matrix[start : start + _CANDIDATES_PER_BATCH].T
            width = approx_scores.shape[1]
            in_batch = (excluded_columns >= start) & (excluded_columns < start + width)
            approx_scores[
                excluded_rows[in_batch], excluded_columns[in_batch] - start
            ] = -np.inf
            cutoff = np.maximum(cutoff, _kth_score_lower_bound(k, approx_scores))

            row, column = np.divmod(
                np.flatnonzero(approx_scores >= (cutoff - margin)[:, None]), width
            )
            column += start
            keep_mask = (
                np.where(is_zero[row], column, self._earlier_copies[column])
                < max_ties[row]
            )
            row, column = row[keep_mask], column[keep_mask]
            score = np.cumsum(vectors[row] * matrix[column], axis=1)[:, -1] + 0.0

            rows = np.r_[rows, row]
            columns = np.r_[columns, column]
            scores = np.r_[scores, score]
            order = np.lexsort((columns, -self._ranking.key(scores), rows))
            order = order[positions_in_runs(rows[order]) < k]
            rows = rows[order]
            columns = columns[order]
            scores = scores[order]

        return pa.record_batch(
            {
                "query_id": queries["id"].combine_chunks().take(rows),
                "match_rank": (positions_in_runs(rows) + 1).astype(np.int32),
                "match_id": self._candidates.ids.take(columns),
                "score": scores,
            }
        )

    def _barred(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the score matrix entries to exclude."""
        rows, columns = np.empty(0, int), np.empty(0, int)
        if "barred" in queries.schema.names:
            lengths = as_array(pc.list_value_length(queries["barred"]).fill_null(0))
            rows = np.repeat(np.arange(len(queries)), lengths)
            columns = self._candidates.locate(pc.list_flatten(queries["barred"]))
        if self._ranking.skip_self:
            rows = np.r_[rows, np.arange(len(queries))]
            columns = np.r_[columns, self._candidates.locate(queries["id"])]
        return rows[columns >= 0], columns[columns >= 0]


def merge_top_k(batches: Sequence[pa.RecordBatch], ranking: Ranking) -> pa.RecordBatch:
    """Merge the matches from several candidate blocks into one top-k list per query."""
    matches = pa.concat_batches(batches)
    keyed = matches.append_column(
        "key", pa.array(-ranking.key(as_array(matches["score"])))
    )
    ordered = keyed.sort_by(
        [(name, "ascending") for name in ("query_id", "key", "match_id")]
    )
    ranks = positions_in_runs(as_array(ordered["query_id"])).astype(np.int32)
    ranked = ordered.drop_columns("key").set_column(
        1, "match_rank", pa.array(ranks + 1)
    )
    return ranked.filter(ranks < ranking.k)


def with_score_thresholds(
    queries: pa.RecordBatch, matches: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Add a ``floor`` column: each query's k-th score so far, or null with fewer than k matches."""
    kth_matches = matches.filter(pc.field("match_rank") == k)
    thresholds = kth_matches["score"].take(
        pc.index_in(queries["id"], kth_matches["query_id"])
    )
    return queries.append_column("floor", thresholds)


def _kth_score_lower_bound(k: int, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score, using the maxima of column buckets."""
    n_rows, width = scores.shape
    if width < k:
        return np.full(n_rows, -np.inf)
    n_buckets = min(width, max(128, 8 * k))
    maxima = (
        scores[:, : width - width % n_buckets]
        .reshape(n_rows, -1, n_buckets)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]


def _earlier_copies(matrix: np.ndarray) -> np.ndarray:
    """Count the preceding duplicates of each row."""
    if not matrix.size:
        return np.zeros(len(matrix), dtype=int)
    row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    counts = np.empty(len(matrix), dtype=int)
    counts[order] = positions_in_runs(row_bytes[order])
    return counts
