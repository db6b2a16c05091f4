"""Brute-force, single-machine reference implementations of the library's algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd

Vectors = dict[object, np.ndarray]


def as_vectors(df: pd.DataFrame) -> Vectors:
    return {key: np.array(features) for key, features in zip(df["id"], df["features"])}


def assemble_vectors(df: pd.DataFrame, key: str) -> Vectors:
    """Assemble vectors from long-format data with one row per id and ``dim``."""
    assert not df.duplicated([key, "dim"]).any()
    return {
        name: group.to_numpy()
        for name, group in df.sort_values("dim").groupby(key).factor
    }


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-8
) -> None:
    assert actual.keys() == expected.keys()
    if expected:
        aligned_actual = [actual[key] for key in expected]
        np.testing.assert_allclose(
            aligned_actual, list(expected.values()), atol=tolerance
        )


def rmse(errors) -> float:
    return float(np.sqrt(np.nanmean(np.square(errors))))


def solve_side(
    ratings: pd.DataFrame, id_col: str, fixed_factors: Vectors, reg_param: float
) -> Vectors:
    """Solve a ridge regression for each id in ``id_col``, with the other side's factors fixed."""
    other_col = "item_id" if id_col == "user_id" else "user_id"
    factors = {}
    for key, group in ratings[ratings[other_col].isin(fixed_factors)].groupby(id_col):
        design = np.array([fixed_factors[other_id] for other_id in group[other_col]])
        penalty = reg_param * len(group) * np.eye(design.shape[1])
        moments = design.T @ group["rating"].to_numpy()
        factors[key] = np.linalg.solve(design.T @ design + penalty, moments)
    return factors


def top_matches(
    queries: Vectors, candidates: Vectors, k: int, barred=frozenset()
) -> list[tuple]:
    """Return each query's top ``k`` (query, rank, candidate, score), excluding ``barred`` pairs."""
    rows = []
    for query, vector in queries.items():
        scores = {
            c: float(vector @ v)
            for c, v in candidates.items()
            if (query, c) not in barred
        }
        top_k = sorted(scores, key=lambda c: (-scores[c], c))[:k]
        rows += [(query, rank, c, scores[c]) for rank, c in enumerate(top_k, 1)]
    return sorted(rows)


def cosine(left: np.ndarray, right: np.ndarray) -> float:
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(left @ right / norm_product) if norm_product else 0.0


def select_diverse_items(user: np.ndarray, items: Vectors) -> list:
    scores = {item: score for _, _, item, score in top_matches({0: user}, items, 50)}
    selected = []
    cosines = {item: [] for item in scores}
    while len(selected) < 10 and cosines:
        gains = {
            item: round(scores[item] - 2 * max(cosines[item], default=0), 9)
            for item in cosines
        }
        selected.append(min(gains, key=lambda item: (-gains[item], item)))
        del cosines[selected[-1]]
        for item, item_cosines in cosines.items():
            item_cosines.append(cosine(items[item], items[selected[-1]]))
    return selected


def components(edges) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbors: dict = {}
    for source, target in edges:
        neighbors.setdefault(source, set()).add(target)
        neighbors.setdefault(target, set()).add(source)
    connected_components = []
    while neighbors:
        members, frontier = set(), {next(iter(neighbors))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbors.pop(node) for node in frontier)) - members
            )
        connected_components.append(members)
    return connected_components


def association_rules(likes, needed: float) -> list[tuple]:
    """Return rules as (antecedent, consequent, support count, confidence, lift) tuples.

    Each rule has a support count of at least ``needed`` and a confidence of at least 0.5.
    """
    users_by_item: dict = {}
    for user, item in likes:
        users_by_item.setdefault(item, set()).add(user)
    all_users = set().union(*users_by_item.values())
    rules, stack = [], [([], all_users)]
    while stack:
        antecedent, users = stack.pop()
        for item in users_by_item.keys() - antecedent:
            if len(common_users := users & users_by_item[item]) >= needed:
                confidence = len(common_users) / len(users)
                if antecedent and confidence >= 0.5:
                    lift = confidence * len(all_users) / len(users_by_item[item])
                    rules.append(
                        (antecedent, item, len(common_users), confidence, lift)
                    )
                if not antecedent or item > antecedent[-1]:
                    stack.append(([*antecedent, item], common_users))
    return sorted(rules)
