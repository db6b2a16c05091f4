"""Best-fit bin packing for one block of items."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import as_array


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bin_ids, offsets = [], []
    open_bins: list[tuple[int, int]] = []
    for i, length in enumerate(lengths.tolist()):
        best_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_index) if best_index < len(open_bins) else (capacity, i)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def pack_partition(
    items: pa.Table, capacity: int, min_load: float, max_residuals: int
) -> pa.Table:
    """Assign each item a ``bin`` and ``offset`` using best-fit decreasing, breaking ties by ``lot``.

    Up to ``max_residuals`` of the emptiest bins below ``min_load`` are marked for merging by setting
    ``residual`` to the bin's load on their first item. Merging the rest would gain little, since best
    fit never leaves two bins that fit into one.
    """
    items = items.sort_by([("length", "descending"), ("lot", "ascending")])
    lengths = as_array(items["length"])
    bin_ids, offsets = best_fit(lengths, capacity)
    loads = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero((bin_ids == np.arange(len(items))) & (loads < min_load))
    null_mask = np.ones(len(items), dtype=bool)
    null_mask[
        underfull[np.argsort(loads[underfull], kind="stable")][:max_residuals]
    ] = False
    return (
        items.select(["item", "lot", "partition"])
        .append_column("bin", items["item"].take(bin_ids))
        .append_column("offset", pa.array(offsets))
        .append_column("residual", pa.array(loads, mask=null_mask))
    )
