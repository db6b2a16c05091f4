"""Tests that fits too large for one task match Spark ALS, with bounded shuffles and memory."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pytest

from tasteloom import Als, GridSearch, als_grid
from tasteloom.limits import TASK_ROWS
from tasteloom.models import als, catalog_fit
from tasteloom.models.als_input import AlsInput
from tasteloom.operators.rating_blocks import RatingBlocks
from tests.brute_force import as_vectors, assert_same_vectors
from tests.support import to_pandas, planted_rating, make_ratings_df, settings


def make_random_ratings(spark, n_users: int, n_items: int, id_type: str = "bigint"):
    rng = Random(4)
    cast_id = str if id_type == "string" else int
    pairs = [(rng.randrange(n_users), rng.randrange(n_items)) for _ in range(2000)]
    rows = [
        (cast_id(user), cast_id(item), planted_rating(user, item))
        for user, item in pairs
    ]
    return make_ratings_df(spark, rows, id_type)


def assert_same_model(actual, expected) -> None:
    for actual_factors, expected_factors in (
        (actual.users, expected.users),
        (actual.items, expected.items),
    ):
        assert_same_vectors(
            as_vectors(to_pandas(actual_factors.rows)),
            as_vectors(to_pandas(expected_factors.rows)),
            1e-4,
        )


def forbid_distributed_iterations(monkeypatch) -> None:
    original_als = als.ALS

    def init_only_als(**kwargs):
        assert (
            kwargs["maxIter"] == 0
        ), "Every vector would be shuffled to each of Spark's blocks"
        return original_als(**kwargs)

    monkeypatch.setattr(als, "ALS", init_only_als)
    monkeypatch.setattr(
        als, "both_sides", lambda *_, **__: pytest.fail("Iterated on tables")
    )


@pytest.mark.parametrize("alpha", [None, 2.0])
def test_small_catalog_fit_matches_spark_als_without_its_shuffles(
    spark, monkeypatch, alpha
):
    ratings = make_random_ratings(spark, 300, 12)
    trainer = Als(6, 3, 0.05, alpha, blocks=2)
    if alpha:
        ratings = ratings.selectExpr("user_id", "item_id", "1d AS rating").distinct()
    spark_model = trainer(ratings)
    forbid_distributed_iterations(monkeypatch)
    with settings(spark, {TASK_ROWS: "100"}):
        assert_same_model(trainer(ratings), spark_model)


def test_grid_search_reuses_iterations_of_longest_fit(spark, monkeypatch):
    ratings = make_random_ratings(spark, 300, 12)
    search = GridSearch(als_grid((3,), (3, 1), (0.05,)))
    spark_model = search(ratings)
    solve_calls = []
    original_solve = catalog_fit._solve_items
    monkeypatch.setattr(
        catalog_fit,
        "_solve_items",
        lambda *args: solve_calls.append(1) or original_solve(*args),
    )
    with settings(spark, {TASK_ROWS: "1000"}):
        staged_model = search(ratings)
    assert len(solve_calls) == 3
    assert_same_model(staged_model, spark_model)
    for trial, expected in zip(
        staged_model.notes["trials"], spark_model.notes["trials"], strict=True
    ):
        assert trial == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_fit_with_many_users_and_items_matches_spark_als_without_its_shuffles(
    spark, monkeypatch, id_type
):
    ratings = make_random_ratings(spark, 300, 200, id_type)
    trainer = Als(8, 3, 0.05, blocks=8)
    spark_model = trainer(ratings)
    forbid_distributed_iterations(monkeypatch)
    with settings(spark, {TASK_ROWS: "200"}):
        assert_same_model(trainer(ratings), spark_model)


@pytest.mark.parametrize(("n_items", "n_sides"), [(12, 1), (200, 2)])
def test_grid_search_builds_rating_blocks_once_and_unpersists_them(
    spark, monkeypatch, n_items, n_sides
):
    ratings = make_random_ratings(spark, 300, n_items)
    search = GridSearch(als_grid((3, 4), (1,), (0.05,)))
    spark_model = search(ratings)
    built_blocks = []
    original_enter = RatingBlocks.__enter__
    monkeypatch.setattr(
        RatingBlocks,
        "__enter__",
        lambda self: built_blocks.append(self) or original_enter(self),
    )
    with settings(spark, {TASK_ROWS: "1000"}):
        assert_same_model(search(ratings), spark_model)
    assert len(built_blocks) == n_sides
    assert not any(blocks.packs.storageLevel.useMemory for blocks in built_blocks)


def count_rating_scans(spark, ratings) -> float:
    """Return the number of times a large fit scans its encoded ratings."""
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    with settings(spark, {TASK_ROWS: "1000"}):
        als_input = AlsInput.of(ratings)
        encoded = als_input.coded.mapInArrow(count_rows, als_input.coded.schema)
        Als(3, 1, 0.05).fit(replace(als_input, coded=encoded))
    return n_rows_read.value / als_input.n_ratings


@pytest.mark.parametrize(("n_items", "n_sides"), [(12, 1), (200, 2)])
def test_fit_scans_ratings_only_to_build_blocks(spark, n_items, n_sides):
    assert (
        count_rating_scans(spark, make_random_ratings(spark, 300, n_items)) == n_sides
    )


def test_string_ids_are_encoded_once_for_user_and_item_blocks(spark):
    assert (
        count_rating_scans(spark, make_random_ratings(spark, 300, 200, "string")) == 1
    )
