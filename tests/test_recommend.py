"""Top-k recommendation tests against hand-computed or brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from tasteloom import recommend_items, recommend_users
from tasteloom.operators.groups import apply_to_tiles
from tasteloom.recommend import neighbors
from tasteloom.recommend.capacity import allocate_items
from tasteloom.recommend.cold_users import recommend_best_rated
from tasteloom.recommend.diversity import recommend_diverse_items
from tasteloom.recommend.list_table import RecommendationTable
from tasteloom.recommend.neighbors import find_item_neighbors
from tasteloom.recommend.requests import answer_requests
from tasteloom.recommend.rules import mine_association_rules
from tasteloom.session import create_small_df
from tests import brute_force
from tests.brute_force import cosine
from tests.support import make_factor_model, make_ratings_df, rows_of, make_toy_model

REQUEST_SCHEMA = "request_id long, mode_flag string, raw_id string"


def get_recommended_ids(recs_df, query_id) -> list:
    return [row[2] for row in rows_of(recs_df) if row[0] == query_id]


def test_top_k_is_capped_at_candidate_count_and_breaks_ties_by_lower_id(spark):
    assert get_recommended_ids(recommend_items(make_toy_model(spark)), 1) == [
        10,
        20,
        40,
        30,
    ]
    assert get_recommended_ids(recommend_users(make_toy_model(spark), k=2), 20) == [
        2,
        3,
    ]


def test_diversity_demotes_duplicate_of_selected_item(spark, either_way):
    model = make_factor_model(
        spark, {1: [1, 0.9]}, {10: [2, 0], 11: [2, 0], 12: [0, 2], 13: [0, 0]}
    )
    assert get_recommended_ids(recommend_diverse_items(model), 1) == [10, 12, 11, 13]


def test_each_request_returns_recommendations_or_first_validation_error(
    spark, either_way
):
    raw_inputs = [
        (" -I\t", "+01 "),
        ("-u", "20"),
        ("-x", "?"),
        ("-i", "1.0"),
        ("-u", "1"),
    ]
    requests = [
        (request_id, *request) for request_id, request in enumerate(raw_inputs, 1)
    ]
    responses_df = answer_requests(
        make_toy_model(spark), create_small_df(spark, requests * 2, REQUEST_SCHEMA), k=1
    )
    assert rows_of(responses_df) == [
        (1, 1, "ok", 1, 10, 4.0),
        (2, 1, "ok", 2, 20, 4.0),
        (3, 0, "bad_mode", None, None, None),
        (4, 0, "bad_id", None, None, None),
        (5, 0, "unknown_id", None, None, None),
    ]


def test_known_user_is_not_reported_unknown_when_model_has_no_items(spark):
    requests_df = create_small_df(
        spark, [(1, "-i", "1"), (2, "-i", "2")], REQUEST_SCHEMA
    )
    responses_df = answer_requests(make_factor_model(spark, {1: [1]}, {}), requests_df)
    assert rows_of(responses_df["request_id", "status"]) == [(2, "unknown_id")]


def test_best_rated_finds_unrated_items_for_users_with_long_histories(
    spark, either_way
):
    items_by_user = {0: range(700), 1: set(range(700)) - {3, 256, 699}, 2: range(250)}
    ratings = [
        (user, item, 5 - item / 200)
        for user, items in items_by_user.items()
        for item in items
    ]
    users_df = spark.range(4).toDF("user_id")
    recs_df = recommend_best_rated(
        users_df, make_ratings_df(spark, ratings), damping=0.0
    ).cache()
    expected = [[], [3, 256, 699], list(range(250, 260)), list(range(10))]
    assert [get_recommended_ids(recs_df, user) for user in range(4)] == expected


@pytest.mark.parametrize("min_common", [1, 3])
def test_neighbors_count_every_user_and_split_hot_items(spark, either_way, min_common):
    rng = np.random.default_rng(6)
    is_rated = rng.random((130, 40)) < 0.06
    is_rated[:3], is_rated[:, :2] = True, True
    ratings = is_rated * rng.integers(-1, 6, is_rated.shape).astype(float)
    ratings[:, 5] = 0
    n_common = is_rated.T.astype(int) @ is_rated

    expected = []
    for item in range(40):
        cosines = {
            other: cosine(ratings[:, item], ratings[:, other]) for other in range(40)
        }
        eligible = [
            o
            for o in cosines
            if o != item and cosines[o] > 0 and n_common[item, o] >= min_common
        ]
        top_neighbors = sorted(
            eligible, key=lambda other: (-round(cosines[other], 9), other)
        )[:5]
        expected += [
            (item, rank, o, cosines[o], n_common[item, o])
            for rank, o in enumerate(top_neighbors, 1)
        ]
    ratings_df = make_ratings_df(
        spark, [(u, i, ratings[u, i]) for u, i in np.argwhere(is_rated)]
    )
    assert rows_of(find_item_neighbors(ratings_df, 5, min_common)) == list(
        map(pytest.approx, expected)
    )


@pytest.mark.parametrize(("n_blocks", "share"), [(50, 0.25), (200, 0.65)])
def test_neighbor_tiles_shuffle_fewer_rows_than_self_join(
    spark, monkeypatch, n_blocks, share
):
    rng = np.random.default_rng(7)
    shuffled_row_counts = []
    counts = rng.lognormal(3.5, 0.9, 400).clip(1, 600).astype(int)
    pairs = [
        (u, i) for u, count in enumerate(counts) for i in rng.choice(2000, count, False)
    ]

    def record_row_count(left_df, right_df, *args):
        shuffled_row_counts.append(left_df.count() + right_df.count())
        return apply_to_tiles(left_df, right_df, *args)

    monkeypatch.setattr(neighbors, "apply_to_tiles", record_row_count)
    find_item_neighbors(
        make_ratings_df(spark, [(*pair, 1.0) for pair in pairs]), n_blocks=n_blocks
    )
    assert shuffled_row_counts[0] < share * (counts * (counts - 1)).sum()


def test_rules_allow_any_itemset_size_and_count_user_who_likes_all_items(
    spark, either_way
):
    is_liked = np.random.default_rng(8).random((60, 300)) < [0.7] * 6 + [0.01] * 294
    is_liked[0] = True
    likes = np.argwhere(is_liked).tolist()
    actual = rows_of(
        mine_association_rules(
            create_small_df(spark, likes, "user_id long, item_id long")
        )
    )
    expected = brute_force.association_rules(likes, needed=10)
    assert max(len(antecedent) for antecedent, *_ in expected) >= 3
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [pytest.approx(row[3:]) for row in expected]


def test_empty_input_produces_no_rules(spark):
    assert mine_association_rules(make_ratings_df(spark, [])).isEmpty()


def test_allocation_returns_fewer_than_k_items_when_capacity_is_exhausted(spark):
    allocated_df = allocate_items(make_toy_model(spark), capacity=1, k=2)
    assert rows_of(allocated_df) == [
        (2, 1, 20, 4.0),
        (2, 2, 40, 4.0),
        (3, 1, 10, 5.0),
        (3, 2, 30, 1.5),
    ]


def test_refresh_replaces_recommendations_and_is_idempotent(spark, tmp_path):
    table = RecommendationTable(spark, str(tmp_path))
    schema = "user_id long, rec_rank int, item_id long, score double"
    old_rows = [(1, 1, 10, 5.0), (1, 2, 20, 4.0), (2, 1, 10, 3.0)]
    new_rows = [(1, 1, 10, 4.5), (1, 2, 30, 4.2), (1, 3, 20, 4.0)]
    table.refresh(create_small_df(spark, old_rows, schema))
    assert rows_of(table.refresh(create_small_df(spark, new_rows, schema))) == [
        (1, 10, "keep", 1, 1, 4.5),
        (1, 20, "move", 2, 3, 4.0),
        (1, 30, "insert", None, 2, 4.2),
        (2, 10, "delete", 1, None, None),
    ]
    rerun_df = table.refresh(create_small_df(spark, new_rows, schema))
    assert {row.action for row in rerun_df.collect()} == {"keep"}
    assert rows_of(table.read()) == new_rows
