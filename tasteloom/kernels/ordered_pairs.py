"""Count concordant pairs of rows without enumerating them."""

from __future__ import annotations

import numpy as np

from tasteloom.kernels.arrays import run_starts


def count_ascending_pairs(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Count the pairs per group in which one row is strictly lower in both x and y.

    Each row represents ``weight`` identical rows. Group indices are zero-based. A pair is counted
    at the most significant bit in which its y ranks differ, which takes one sort per bit.
    """
    y_rank = np.unique(y, return_inverse=True)[1]
    # Sort ties in x by descending y, so that they are not counted as concordant.
    order = np.lexsort((-y_rank, x, group))
    counts = np.zeros(group.max() + 1, dtype=np.int64)
    for bit in reversed(range(int(y_rank.max()).bit_length())):
        group = group[order]
        y_rank = y_rank[order]
        weight = weight[order]
        starts = run_starts(group, y_rank >> (bit + 1))
        run_start = np.repeat(starts, np.diff(starts, append=len(group)))
        is_high = (y_rank >> bit) & 1
        low_weight = weight * (1 - is_high)
        low_prefix_sum = np.cumsum(low_weight) - low_weight
        np.add.at(
            counts,
            group,
            is_high * weight * (low_prefix_sum - low_prefix_sum[run_start]),
        )
        order = np.argsort(2 * run_start + is_high, kind="stable")
    return counts
