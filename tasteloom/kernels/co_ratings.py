"""Item-item similarity from co-ratings, computed for one tile of a sparse matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.kernels.arrays import (
    as_array,
    as_matrix,
    concatenated_ranges,
    positions_in_runs,
    run_starts,
)
from tasteloom.kernels.top_k import Ranking

_PRODUCTS_PER_BATCH = 2**19
_SUMS = ("dot", "n_common", "aside_dot", "aside_common", "scale")


class _Block:
    """Ratings for one side of a tile, with items indexed in ascending id order."""

    def __init__(self, baskets: pa.Table, catalogs: pa.Table, side: str, order: str):
        baskets, catalog = (
            t.filter(pc.equal(t["block"], t[side])) for t in (baskets, catalogs)
        )
        entries = pa.table(
            {
                "user_id": baskets["user_id"].take(
                    pc.list_parent_indices(baskets["item_id"])
                ),
                "item_id": pc.list_flatten(baskets["item_id"]),
                "rating": pc.list_flatten(baskets["rating"]),
            }
        ).sort_by(order)
        self.users = as_array(entries["user_id"])
        self.ratings = as_array(entries["rating"])
        self.ids = entries["item_id"].unique().sort()
        self.items = as_array(pc.index_in(entries["item_id"], self.ids)).astype(
            np.int64
        )
        item_stats = catalog["items"].combine_chunks().flatten()
        item_stats = item_stats.take(pc.index_in(self.ids, item_stats.field("item_id")))
        self.norms, self.is_split = (
            as_array(item_stats.field(f)) for f in ("norm", "is_split")
        )
        self.set_aside = as_matrix(item_stats.field("set_aside"))


def compare_tile(
    baskets: pa.Table, catalogs: pa.Table, ranking: Ranking, min_common: int
) -> pa.Table:
    """Return each item's top-k neighbors in the tile's other block, with their cosine terms.

    ``dot`` and ``n_common`` cover the users in the tile, and the ``aside_`` columns cover those
    stored separately in ``set_aside``. An item that is split across blocks has only partial sums,
    so all of its pairs are kept.
    """
    a = _Block(baskets, catalogs, "low", "item_id")
    b = _Block(baskets, catalogs, "high", "user_id")
    forward, backward = [], []
    for sums in _pair_sums(a, b):
        pairs = _candidate_pairs(a, b, *sums, ranking, min_common)
        forward.append(_top_k_pairs(pairs, "i", "j", ranking.k))
        # A diagonal tile has a single catalog and already contains both directions.
        if len(catalogs) > 1:
            backward = [
                _top_k_pairs(pa.concat_batches([*backward, pairs]), "j", "i", ranking.k)
            ]

    def resolve_ids(
        pairs: pa.RecordBatch, left_col: str, right_col: str
    ) -> pa.RecordBatch:
        ids = {left_col: a.ids.take(pairs["i"]), right_col: b.ids.take(pairs["j"])}
        return pa.record_batch(
            dict(sorted(ids.items())) | {name: pairs[name] for name in _SUMS}
        )

    return pa.Table.from_batches(
        [resolve_ids(pairs, "item_id", "neighbor_id") for pairs in forward]
        + [resolve_ids(pairs, "neighbor_id", "item_id") for pairs in backward]
    )


def _candidate_pairs(
    a: _Block,
    b: _Block,
    i: np.ndarray,
    j: np.ndarray,
    dot: np.ndarray,
    n_common: np.ndarray,
    ranking: Ranking,
    min_common: int,
) -> pa.RecordBatch:
    """Return the pairs of distinct items that qualify as neighbors or have partial sums."""
    products = a.set_aside[i] * b.set_aside[j] if len(i) else np.empty((0, 0))
    aside_dot = np.nansum(products, axis=1)
    aside_common = (~np.isnan(products)).sum(axis=1)
    scale = a.norms[i] * b.norms[j]
    cosine = (dot + aside_dot) / scale
    is_partial = a.is_split[i] | b.is_split[j]
    qualifies = (n_common + aside_common >= min_common) & (cosine > 0)
    columns = {"i": i, "j": j, "key": -ranking.key(cosine), "is_partial": is_partial}
    sums = dict(zip(_SUMS, (dot, n_common, aside_dot, aside_common, scale)))
    pairs = pa.record_batch(columns | sums)
    return pairs.filter(
        (as_array(a.ids)[i] != as_array(b.ids)[j]) & (is_partial | qualifies)
    )


def _top_k_pairs(
    pairs: pa.RecordBatch, item_col: str, neighbor_col: str, k: int
) -> pa.RecordBatch:
    """Keep the top ``k`` fully aggregated pairs per item, plus all pairs with partial sums."""
    items = as_array(pairs[item_col])
    is_partial = as_array(pairs["is_partial"])
    order = np.lexsort(
        (as_array(pairs[neighbor_col]), as_array(pairs["key"]), is_partial, items)
    )
    return pairs.take(order[(positions_in_runs(items[order]) < k) | is_partial[order]])


def _pair_sums(a: _Block, b: _Block) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the sparse entries of A'B as (i, j, sum, count), in batches of complete rows."""
    match_starts = np.searchsorted(b.users, a.users, "left")
    n_matches = np.searchsorted(b.users, a.users, "right") - match_starts
    item_starts = run_starts(a.items)
    product_offsets = (np.cumsum(n_matches) - n_matches)[item_starts]
    split_points = item_starts[run_starts(product_offsets // _PRODUCTS_PER_BATCH)][1:]
    n_cols = max(len(b.ids), 1)
    for entries in np.split(np.arange(len(a.users)), split_points):
        a_idx = np.repeat(entries, n_matches[entries])
        b_idx = concatenated_ranges(match_starts[entries], n_matches[entries])
        keys, pair_idx = np.unique(
            a.items[a_idx] * n_cols + b.items[b_idx], return_inverse=True
        )
        dot = np.bincount(pair_idx, a.ratings[a_idx] * b.ratings[b_idx]).astype(float)
        yield *np.divmod(keys, n_cols), dot, np.bincount(pair_idx)
