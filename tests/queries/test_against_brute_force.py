"""Compare queries that cannot be expressed in SQL with single-node reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tasteloom.queries import analysis, evaluation, recommendation, updating
from tasteloom.queries.sql_parts import (
    CUTOFF_SQL,
    SCORED_RATINGS_SQL,
    VALID_RATINGS_SQL,
    parsed_ratings_sql,
)
from tests import brute_force
from tests.brute_force import assert_same_vectors, assemble_vectors, rmse, solve_side
from tests.support import to_pandas, run_sql, parametrize_queries

PAIR_KEYS = ["user_id", "item_id"]


def read_vectors(data_dir: str, side: str) -> brute_force.Vectors:
    return brute_force.as_vectors(
        to_pandas(run_sql(data_dir, f"FROM {side}_factors ORDER BY id"))
    )


def read_valid_ratings(data_dir: str) -> pd.DataFrame:
    return to_pandas(run_sql(data_dir, VALID_RATINGS_SQL))


@parametrize_queries(updating.fold_in_new_users)
def test_user_fold_in_matches_reference(result, any_folder):
    ratings = read_valid_ratings(any_folder)
    new_user_ratings = ratings[~ratings.user_id.isin(read_vectors(any_folder, "user"))]
    expected = solve_side(
        new_user_ratings, "user_id", read_vectors(any_folder, "item"), 0.1
    )
    actual = to_pandas(result)
    assert_same_vectors(assemble_vectors(actual, "user_id"), expected)


@parametrize_queries(updating.refresh_item_factors)
def test_refreshed_item_factors_match_reference(result, any_folder):
    existing = read_vectors(any_folder, "item")
    solved = solve_side(
        read_valid_ratings(any_folder), "item_id", read_vectors(any_folder, "user"), 0.1
    )
    actual = to_pandas(result)
    assert_same_vectors(assemble_vectors(actual, "item_id"), existing | solved)
    changed = {item: "updated" if item in existing else "new" for item in solved}
    assert (
        dict(zip(actual.item_id, actual.status))
        == dict.fromkeys(existing, "kept") | changed
    )


@parametrize_queries(updating.als_warm_start)
def test_warm_start_matches_reference(result, any_folder):
    ratings = read_valid_ratings(any_folder)
    users = read_vectors(any_folder, "user")
    items = read_vectors(any_folder, "item")
    for _ in range(5):
        items |= solve_side(ratings, "item_id", users, 0.1)
        users |= solve_side(ratings, "user_id", items, 0.1)
    actual = to_pandas(result)
    assert_same_vectors(assemble_vectors(actual[actual.side == "user"], "id"), users)
    assert_same_vectors(assemble_vectors(actual[actual.side == "item"], "id"), items)


@parametrize_queries(evaluation.blend_saved_models)
def test_blend_matches_least_squares_fit(result, any_folder):
    scored_sql = (
        f"SELECT *, rated_at < {CUTOFF_SQL} AS is_past FROM ({SCORED_RATINGS_SQL})"
    )
    scored = to_pandas(run_sql(any_folder, f"{scored_sql} WHERE rated_at IS NOT NULL"))
    scored = scored.dropna(subset="prior_prediction")
    scored = scored.assign(one=1.0)
    feature_cols = ["one", "prediction", "prior_prediction"]
    train = scored[scored.is_past]
    test = scored[~scored.is_past]
    weights = np.linalg.lstsq(train[feature_cols], train.rating)[0]
    predictions = (test[feature_cols] @ weights, test.prediction, test.prior_prediction)
    expected = (
        len(train),
        len(test),
        *weights,
        *(rmse(pred - test.rating) for pred in predictions),
    )
    [blend] = result.to_pylist()
    assert tuple(blend.values()) == pytest.approx(expected)


@parametrize_queries(recommendation.diversify_recommendations)
def test_diversified_recommendations_match_reference(result, any_folder):
    users = read_vectors(any_folder, "user")
    items = read_vectors(any_folder, "item")
    recs = to_pandas(result)
    assert set(recs.user_id) == set(users)
    for user, user_recs in recs.sort_values("rec_rank").groupby("user_id"):
        assert list(user_recs.rec_rank) == list(range(1, 11))
        assert list(user_recs.item_id) == brute_force.select_diverse_items(
            users[user], items
        )
        np.testing.assert_allclose(
            user_recs.score, [users[user] @ items[item] for item in user_recs.item_id]
        )


@pytest.mark.parametrize(
    ("query", "owners", "listed", "recall"),
    [
        (recommendation.approx_recommend_items, "user", "item", 0.9),
        (recommendation.approx_recommend_users, "item", "user", 0.9),
        (recommendation.approx_similar_users, "user", "user", 0.8),
    ],
)
def test_approximate_top_k_meets_recall_threshold(
    result, any_folder, query, owners, listed, recall
):
    queries, candidates = read_vectors(any_folder, owners), read_vectors(
        any_folder, listed
    )
    if owners == listed:
        queries = candidates = {
            k: v / np.linalg.norm(v) for k, v in queries.items() if v.any()
        }
    scores = np.array(list(queries.values())) @ np.array(list(candidates.values())).T
    if owners == listed:
        np.fill_diagonal(scores, -np.inf)

    actual = to_pandas(result).set_axis(["owner", "place", "match", "score"], axis=1)
    actual = actual.sort_values(
        ["owner", "score", "match"], ascending=[True, False, True]
    )
    assert list(actual.place) == list(range(1, 11)) * len(queries)
    assert not actual.duplicated(["owner", "match"]).any()
    query_indices = pd.Index(queries).get_indexer(actual.owner)
    exact_scores = scores[query_indices, pd.Index(candidates).get_indexer(actual.match)]
    np.testing.assert_allclose(actual.score, exact_scores, atol=1e-12)
    assert (
        np.mean(exact_scores >= np.sort(scores)[query_indices, -10] - 1e-12) >= recall
    )


@parametrize_queries(recommendation.implicit_feedback_recommend)
def test_implicit_recommendations_are_competitive_with_popularity_baseline(
    result, folder
):
    interactions_sql = """
        SELECT DISTINCT user_id, item_id FROM rating_events
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    """
    history = to_pandas(
        run_sql(folder, f"{interactions_sql} AND rated_at < {CUTOFF_SQL}")
    )
    holdout = to_pandas(
        run_sql(folder, f"{interactions_sql} AND rated_at >= {CUTOFF_SQL}")
    )
    recs = to_pandas(result)
    rec_counts = recs.groupby("user_id").item_id.nunique()
    assert rec_counts.to_dict() == dict.fromkeys(history.user_id, 10)
    assert set(recs.item_id) <= set(history.item_id)
    assert recs.merge(history).empty

    popular_items = (
        history.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_recs = pd.DataFrame(
        [
            (user, item)
            for user, seen in history.groupby("user_id").item_id
            for item in popular_items[~popular_items.isin(seen)][:10]
        ],
        columns=PAIR_KEYS,
    )
    if len(history) >= 10_000:
        min_hit_ratio = 1.05 if len(history) >= 100_000 else 0.9
        assert len(recs.merge(holdout)) >= min_hit_ratio * len(
            baseline_recs.merge(holdout)
        )


@parametrize_queries(analysis.rating_graph_components)
def test_connected_components_match_reference(result, any_folder):
    ratings = to_pandas(run_sql(any_folder, parsed_ratings_sql("restaurants")))
    edges = [
        (("user", user), ("item", item))
        for user, item in zip(ratings.user_id, ratings.item_id)
    ]
    expected = []
    for nodes in brute_force.components(edges):
        user_ids = [node_id for side, node_id in nodes if side == "user"]
        component_stats = (min(user_ids), len(user_ids), len(nodes) - len(user_ids))
        expected += [(*node, *component_stats) for node in nodes]
    assert sorted(to_pandas(result).itertuples(index=False)) == sorted(expected)


@parametrize_queries(analysis.rating_spectrum)
def test_singular_values_match_numpy(result, any_folder):
    ratings = to_pandas(run_sql(any_folder, parsed_ratings_sql("books"))).sort_values(
        "line_id"
    )
    latest_ratings = ratings.groupby(PAIR_KEYS).rating.last()
    matrix = (latest_ratings - latest_ratings.mean()).unstack(fill_value=0.0).to_numpy()
    actual = to_pandas(result)
    assert list(actual.sv_rank) == list(range(1, 11))
    np.testing.assert_allclose(
        actual.singular_value, np.linalg.svdvals(matrix)[:10], rtol=0.01
    )
    np.testing.assert_allclose(actual.matrix_norm, np.linalg.norm(matrix))


@parametrize_queries(evaluation.approx_error_quantiles)
def test_error_quantiles_are_within_tolerance(result, any_folder):
    scored = to_pandas(run_sql(any_folder, SCORED_RATINGS_SQL))
    actual = to_pandas(result).sort_values("pct")
    assert set(actual.month_start) == set(scored.month_start)
    for month, quantiles in actual.groupby("month_start"):
        errors = scored.error[scored.month_start == month].abs()
        assert list(quantiles.pct) == [50, 90, 95, 99]
        assert (
            quantiles.abs_error.is_monotonic_increasing
            and quantiles.abs_error.isin(errors).all()
        )
        for row in quantiles.itertuples():
            assert row.n_scored == len(errors)
            assert 100 * (errors <= row.abs_error).mean() >= row.pct - 0.5
            assert 100 * (errors < row.abs_error).mean() <= row.pct + 0.5


@parametrize_queries(analysis.approx_audience_sizes)
def test_audience_sizes_are_within_tolerance(result, any_folder):
    ratings = read_valid_ratings(any_folder).sort_values("month_start")
    group_keys = ["item_id", "month_start"]
    item_months = ratings.assign(is_new=~ratings.duplicated(PAIR_KEYS)).groupby(
        group_keys
    )
    actual = to_pandas(result).set_index(group_keys).sort_index()
    assert actual.n_rows.to_dict() == item_months.size().to_dict()
    cumulative_users = item_months.is_new.sum().groupby("item_id").cumsum()
    monthly_users = item_months.user_id.nunique()
    for estimate, exact in (
        (actual.month_users, monthly_users),
        (actual.users_to_date, cumulative_users),
    ):
        assert (abs(estimate - exact) <= np.maximum(0.05 * exact, 2)).all()


@parametrize_queries(analysis.user_taste_clusters)
def test_taste_clusters_are_consistent_and_compact(result, folder):
    actual = to_pandas(result).sort_values("user_id")
    users = read_vectors(folder, "user")
    assert list(actual.user_id) == list(users)
    assert list(actual.cluster_id.unique()) == list(range(8))
    points = np.array(list(users.values()))
    labels = actual.cluster_id.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(actual.sq_distance, assigned_sq_distances, atol=1e-9)
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        actual.sq_distance.sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )


@parametrize_queries(evaluation.replay_online_error)
def test_online_replay_errors_match_reference(result, any_folder):
    items = read_vectors(any_folder, "item")
    ratings = read_valid_ratings(any_folder)
    events = ratings[ratings.item_id.isin(items)].drop_duplicates("event_id")
    history_by_user = defaultdict(list)
    ratings_by_item = defaultdict(list)
    errors_by_bucket = defaultdict(list)
    for event in events.sort_values(["received_at", "event_id"]).itertuples():
        user_history = history_by_user[event.user_id]
        item_ratings = ratings_by_item[event.item_id]
        vector = items[event.item_id]
        if user_history and item_ratings:
            design, targets = map(np.array, zip(*user_history))
            penalty = 0.1 * len(user_history) * np.eye(len(vector))
            prediction = (
                np.linalg.solve(design.T @ design + penalty, design.T @ targets)
                @ vector
            )
            errors = prediction - event.rating, np.mean(item_ratings) - event.rating
            errors_by_bucket[2 ** int(math.log2(len(user_history)))].append(
                (event.user_id, *errors)
            )
        user_history.append((vector, event.rating))
        item_ratings.append(event.rating)
    expected = []
    for bucket, rows in sorted(errors_by_bucket.items()):
        user_ids, *errors = zip(*rows)
        expected.append(
            pytest.approx((bucket, len(rows), len(set(user_ids)), *map(rmse, errors)))
        )
    assert sorted(to_pandas(result).itertuples(index=False)) == expected


@parametrize_queries(evaluation.model_gap_confidence)
def test_confidence_intervals_match_user_level_bootstrap(result, any_folder):
    scored = to_pandas(run_sql(any_folder, SCORED_RATINGS_SQL)).dropna(
        subset="prior_prediction"
    )
    prior_error = scored.prior_prediction - scored.rating
    squared_errors = scored.assign(n=1, current=scored.error**2, prior=prior_error**2)
    user_sums = (
        squared_errors.groupby("user_id")[["n", "current", "prior"]].sum().to_numpy()
    )
    bootstrap_weights = np.random.default_rng(1).multinomial(
        len(user_sums), [1 / len(user_sums)] * len(user_sums), 4000
    )
    sums = np.vstack([user_sums.sum(axis=0), bootstrap_weights @ user_sums])
    current_rmse, prior_rmse = np.sqrt(sums[:, 1:] / sums[:, :1]).T
    actual = to_pandas(result).set_index("measure")
    assert len(actual) == 3
    for measure, values in {
        "current": current_rmse,
        "prior": prior_rmse,
        "gap": current_rmse - prior_rmse,
    }.items():
        n_rows, n_users, estimate, *interval = actual.loc[measure]
        assert (n_rows, n_users, estimate) == pytest.approx(
            (len(scored), len(user_sums), values[0])
        )
        expected_bounds = np.quantile(values[1:], [0.025, 0.975])
        assert interval == pytest.approx(
            expected_bounds, abs=0.2 * np.ptp(expected_bounds)
        )


@parametrize_queries(recommendation.recommend_within_capacity)
def test_allocation_respects_capacity_and_is_competitive_with_greedy(
    result, any_folder
):
    users = read_vectors(any_folder, "user")
    items = read_vectors(any_folder, "item")
    capacity = math.ceil(30 * len(users) / len(items))
    recs = to_pandas(result).sort_values(
        ["user_id", "score", "item_id"], ascending=[1, 0, 1]
    )
    assert list(recs.rec_rank) == list(range(1, 11)) * len(users)
    assert not recs.duplicated(PAIR_KEYS).any()
    assert recs.item_id.value_counts().max() <= capacity
    exact_scores = [
        users[user] @ items[item] for user, item in zip(recs.user_id, recs.item_id)
    ]
    np.testing.assert_allclose(recs.score, exact_scores, atol=1e-12)

    scores = np.array(list(users.values())) @ np.array(list(items.values())).T
    user_counts = Counter()
    item_counts = Counter()
    greedy_scores = []
    for flat_index in np.argsort(-scores, axis=None, kind="stable").tolist():
        user, item = divmod(flat_index, len(items))
        if user_counts[user] < 10 and item_counts[item] < capacity:
            user_counts[user] += 1
            item_counts[item] += 1
            greedy_scores.append(scores[user, item])
    assert recs.score.sum() >= sum(greedy_scores) - 0.005 * np.abs(greedy_scores).sum()


@parametrize_queries(recommendation.train_reranker_and_recommend)
def test_reranker_outperforms_first_stage_and_popularity_baseline(result, any_folder):
    users = read_vectors(any_folder, "user")
    items = read_vectors(any_folder, "item")
    history = to_pandas(
        run_sql(any_folder, f"{VALID_RATINGS_SQL} AND rated_at < {CUTOFF_SQL}")
    )
    holdout = to_pandas(
        run_sql(any_folder, f"{VALID_RATINGS_SQL} AND rated_at >= {CUTOFF_SQL}")
    )
    excluded_pairs = set(zip(history.user_id, history.item_id))
    first_stage = brute_force.top_matches(users, items, 100, excluded_pairs)
    candidates = pd.DataFrame(
        first_stage, columns=["user_id", "place", "item_id", "dot"]
    )
    recs = to_pandas(result).merge(candidates).sort_values(["user_id", "rec_rank"])
    assert len(recs) == len(result) == (candidates.place <= 10).sum()
    assert (
        recs.rec_rank == recs.groupby("user_id").score.rank("first", ascending=False)
    ).all()
    assert not recs.duplicated(PAIR_KEYS).any()
    np.testing.assert_allclose(recs.factor_score, recs["dot"], atol=1e-12)

    def count_hits(df: pd.DataFrame) -> int:
        return len(df.merge(holdout[holdout.rating >= 4][PAIR_KEYS].drop_duplicates()))

    rater_counts = candidates.item_id.map(
        history.groupby("item_id").user_id.nunique()
    ).fillna(0)
    candidates_by_popularity = candidates.loc[
        rater_counts.sort_values(ascending=False, kind="stable").index
    ]
    if len(history) >= 20_000:
        assert count_hits(recs) >= 1.3 * count_hits(candidates[candidates.place <= 10])
    if len(history) >= 200_000:
        assert count_hits(recs) > count_hits(
            candidates_by_popularity.groupby("user_id").head(10)
        )


@parametrize_queries(recommendation.liked_together_rules)
def test_association_rules_match_exhaustive_frequent_itemset_search(result, any_folder):
    ratings = to_pandas(run_sql(any_folder, parsed_ratings_sql("books"))).sort_values(
        "line_id"
    )
    likes = ratings.drop_duplicates(PAIR_KEYS, keep="last").query("rating >= 4")
    min_support = max(10, likes.user_id.nunique() / 100)
    rules = brute_force.association_rules(
        zip(likes.user_id, likes.item_id), min_support
    )
    expected = sorted(
        (",".join(map(str, antecedent)), *rest) for antecedent, *rest in rules
    )
    assert sorted(to_pandas(result).itertuples(index=False)) == list(
        map(pytest.approx, expected)
    )
