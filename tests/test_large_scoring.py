"""Tests for scoring with models and neighbor lists that are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from tasteloom.evaluation.breakdowns import item_errors
from tasteloom.limits import TASK_ROWS
from tasteloom.recommend.neighbors import recommend_by_neighbors
from tasteloom.session import create_small_df
from tests.support import (
    capture_physical_plans,
    make_large_scale_settings,
    get_physical_plan,
    make_ratings_df,
    rows_of,
    settings,
    make_toy_model,
)


def test_large_model_predicts_without_shuffling_a_vector_per_rating(spark):
    pairs = [
        (1, 10, 0.0),
        (1, 10, 0.0),
        (2, 30, 0.0),
        (3, 99, 0.0),
        (9, 10, 0.0),
        (None, 10, 0.0),
    ]
    model = make_toy_model(spark)
    ratings = make_ratings_df(spark, pairs)
    expected = rows_of(model.predict(ratings))
    with settings(spark, make_large_scale_settings(task_rows=2)):
        predictions = model.predict(ratings)
        assert not re.search(
            r"Exchange\nInput.*rating#.*vector#", get_physical_plan(predictions)
        )
        assert rows_of(predictions) == expected
        assert rows_of(model.predict_known(ratings)) == [
            row for row in expected if row[-1]
        ]


def test_item_errors_scales_partitions_with_rating_count(spark):
    model = make_toy_model(spark)
    ratings = make_ratings_df(spark, [(1, 10, 3.0), (2, 10, 3.0)] * 100)
    with settings(spark, {TASK_ROWS: "10"}):
        plans = capture_physical_plans(lambda: item_errors(model, ratings))
        assert re.search(
            r"hashpartitioning\(user_id#\w+, item_id#\w+, 20\), REPARTITION", plans
        )
        assert rows_of(item_errors(model, ratings)) == [
            (10, 200, 2, 3.0, 3.0, 1.0, 1.0)
        ]


def test_neighbor_scores_are_summed_and_ranked_without_a_shuffle(spark):
    ratings = make_ratings_df(
        spark, [(1, 10, 4.0), (1, 20, 2.0), (2, 10, 1.0), (2, 30, 5.0)]
    )
    similarities = [(10, 20, 0.5), (10, 30, 0.25), (20, 30, 1.0)]
    neighbors = create_small_df(
        spark, similarities, "item_id bigint, neighbor_id bigint, similarity double"
    )
    with settings(spark, make_large_scale_settings(task_rows=8)):
        recommendations = recommend_by_neighbors(ratings, neighbors)
        assert not re.search(
            r"Exchange\nInput.*(sum|score)#", get_physical_plan(recommendations)
        )
        assert rows_of(recommendations) == [(1, 1, 30, 3.0), (2, 1, 20, 0.5)]
    with settings(spark, make_large_scale_settings(task_rows=1)):
        assert rows_of(recommend_by_neighbors(ratings, neighbors)) == rows_of(
            recommendations
        )


@pytest.mark.parametrize(("id_type", "n_shuffles"), [("bigint", 1), ("int", 2)])
def test_user_vectors_are_shuffled_once_when_id_types_match(spark, id_type, n_shuffles):
    pairs = [(user, item, 0.0) for user in (1, 2, 3, 9, None) for item in (10, 30)]
    model = make_toy_model(spark)
    ratings = make_ratings_df(spark, pairs, id_type)
    expected = rows_of(model.predict(ratings))
    with settings(spark, make_large_scale_settings(task_rows=2)):
        predictions = model.predict(ratings)
        shuffles = re.findall(
            r"Exchange\nInput.*user_vector#", get_physical_plan(predictions)
        )
        assert len(shuffles) == n_shuffles
        assert rows_of(predictions) == expected
