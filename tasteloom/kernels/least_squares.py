"""Normal equations for fitting a factor vector to its ratings by regularized least squares.

An id's *terms* are its sufficient statistics as one flat row: the rating count n, then the upper
triangle of Z'Z, where each row of Z is a fixed-side vector followed by the rating. Terms are
additive, so a hot id can be split across tasks and a stream can be processed in batches.
"""

from __future__ import annotations

import math

import numpy as np

from tasteloom.kernels.arrays import GroupBlock, as_array, as_matrix, run_starts

_ROWS_PER_BATCH = 512
_ROWS_PER_PRODUCT = 4096


def equation_terms(groups: GroupBlock, vectors: np.ndarray) -> np.ndarray:
    """Compute each group's terms. Groups of equal size share a batched matrix product.

    Large groups are processed in chunks to avoid copying all of their vectors at once.
    """
    ratings, sizes = groups["rating"], groups.sizes
    upper = np.triu_indices(vectors.shape[1] + 1)
    terms = np.zeros((len(sizes), 1 + len(upper[0])))
    terms[:, 0] = sizes
    for size in np.unique(sizes):
        group_idx = np.flatnonzero(sizes == size)
        for chunk in np.split(
            np.arange(size), range(_ROWS_PER_PRODUCT, size, _ROWS_PER_PRODUCT)
        ):
            rows = groups.starts[group_idx, None] + chunk
            stacked = np.dstack([vectors[rows], ratings[rows]])
            terms[group_idx, 1:] += (stacked.transpose(0, 2, 1) @ stacked)[
                :, upper[0], upper[1]
            ]
    return terms


def solve_explicit(terms: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve for the vectors x that minimize sum((rating - x . v)^2) + reg_param * n * |x|^2."""
    counts, gram, moments = unpack_terms(terms)
    return solve_ridge(gram, moments, reg_param * counts)


def solve_implicit(
    terms: np.ndarray, reg_param: float, alpha: float, whole_gram: np.ndarray
) -> np.ndarray:
    """Fit implicit feedback: target 1 with weight 1 + alpha for observed pairs, 0 for the rest.

    Ratings must be 1, and ``whole_gram`` is V'V over all fixed-side vectors
    (Hu, Koren and Volinsky 2008).
    """
    counts, gram, moments = unpack_terms(terms)
    return solve_ridge(
        whole_gram + alpha * gram, (1 + alpha) * moments, reg_param * counts
    )


def predict_from_earlier(
    groups: GroupBlock, vectors: np.ndarray, seq_nums: np.ndarray, reg_param: float
) -> np.ndarray:
    """Predict each row from a vector fitted to its group's preceding rows, in ``seq_nums`` order.

    One row per group may hold ``carried`` terms, which summarize the ratings preceding the whole
    group. Rows with no prior ratings get NaN.
    """
    design = np.column_stack([vectors, groups["rating"]])
    left, right = np.triu_indices(design.shape[1])
    group_idx = groups.owners
    carried = groups.rows["carried"]
    running_terms = np.zeros((len(groups.starts), 1 + len(left)))
    if carried.null_count < len(carried):
        running_terms[group_idx[as_array(carried.is_valid())]] = as_matrix(
            carried.drop_null()
        )
    predictions = np.full(len(group_idx), np.nan)
    order = np.lexsort((seq_nums, group_idx))
    for rows in np.split(order, range(_ROWS_PER_BATCH, len(order), _ROWS_PER_BATCH)):
        batch = design[rows]
        terms = np.column_stack([np.ones(len(rows)), batch[:, left] * batch[:, right]])
        starts = run_starts(group_idx[rows])
        prior_terms = terms.cumsum(axis=0) - terms
        batch_groups = group_idx[rows[starts]]
        sizes = np.diff(starts, append=len(rows))
        prior_terms += np.repeat(
            running_terms[batch_groups] - prior_terms[starts], sizes, axis=0
        )
        running_terms[batch_groups] += np.add.reduceat(terms, starts)
        scored_rows = rows[prior_terms[:, 0] > 0]
        factors = solve_explicit(prior_terms[prior_terms[:, 0] > 0], reg_param)
        predictions[scored_rows] = (factors * vectors[scored_rows]).sum(axis=1)
    return predictions


def unpack_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = math.isqrt(2 * (terms.shape[1] - 1))
    indices = np.zeros((width, width), dtype=int)
    indices[np.triu_indices(width)] = np.arange(1, terms.shape[1])
    indices = np.maximum(indices, indices.T)
    return (
        terms[:, 0],
        terms.take(indices[:-1, :-1], axis=1),
        terms.take(indices[:-1, -1], axis=1),
    )


def solve_ridge(
    gram: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    diagonal = np.arange(gram.shape[1])
    gram[:, diagonal, diagonal] += penalties[:, None]
    return np.linalg.solve(gram, moments[:, :, None])[:, :, 0] + 0.0
