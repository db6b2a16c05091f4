"""Greedy re-ranking by maximal marginal relevance (Carbonell and Goldstein 1998)."""

from __future__ import annotations

import numpy as np

from tasteloom.kernels.top_k import Ranking


def pick_diverse(
    scores: np.ndarray, vectors: np.ndarray, ranking: Ranking, penalty: float
) -> np.ndarray:
    """Return each user's selected candidate indices in rank order. Ties go to the lowest index.

    ``scores`` has shape (n_users, n_candidates), and ``vectors`` holds those candidates' vectors.
    """
    norms = np.linalg.norm(vectors, axis=2, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1.0)
    users = np.arange(len(scores))
    selected = np.empty((len(scores), min(ranking.k, scores.shape[1])), dtype=int)
    relevance = scores.copy()
    max_similarity = np.zeros(scores.shape)
    for step in range(selected.shape[1]):
        best = selected[:, step] = ranking.key(
            relevance - penalty * max_similarity
        ).argmax(axis=1)
        relevance[users, best] = -np.inf
        cosines = np.einsum("ucd,ud->uc", unit_vectors, unit_vectors[users, best])
        max_similarity = np.maximum(max_similarity, cosines) if step else cosines
    return selected
