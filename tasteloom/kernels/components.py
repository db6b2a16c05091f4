"""Connected components of a single block of edges."""

from __future__ import annotations

import numpy as np


def label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest zero-based node index in its connected component."""
    root = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[sources] != root[targets]
        sources = root[sources[is_unmerged]]
        targets = root[targets[is_unmerged]]
    return root
