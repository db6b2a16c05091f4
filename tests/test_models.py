"""Tests for training, tuning and updating models."""

from __future__ import annotations

import re
from itertools import product
from random import Random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tasteloom import RMSE, Als, GridSearch, Metric, als_grid
from tasteloom.kernels.least_squares import equation_terms
from tasteloom.models import als, fit_biases, fit_item_means, updates
from tasteloom.models.als_input import AlsInput
from tasteloom.models.store import load_model, model_path, save_and_reload
from tasteloom.models.tuning import get_tuning_trials
from tasteloom.operators import matrix_rows
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.splits import validation_split
from tasteloom.operators.vector_table import VectorTable
from tests.brute_force import as_vectors, assert_same_vectors, solve_side
from tests.support import (
    make_large_scale_settings,
    make_factors_df,
    to_pandas,
    get_physical_plan,
    planted_rating,
    make_ratings_df,
    rows_of,
    settings,
    make_toy_model,
)

SYNTHETIC_RATINGS = [
    (user, item, planted_rating(user, item))
    for user, item in product(range(30), range(24))
]

# Spark ALS stores its factors as 32-bit floats.
FLOAT32_TOLERANCE = 1e-5


def compute_rmse(model, ratings) -> float:
    return model.predict(ratings).agg(RMSE.of()).first()[0]


def collect_factor_vectors(model) -> list[dict]:
    return [
        as_vectors(to_pandas(factors.rows)) for factors in (model.users, model.items)
    ]


@pytest.mark.parametrize(
    ("id_type", "rename"),
    [
        ("int", lambda n: (-(2**31), -1, 0, 8, 65536, 2**31 - 1)[n]),
        ("bigint", lambda n: n * 2**32),
        ("string", lambda n: ("a", "A", "a ", "e\u0301", "\u00e9", "1")[n]),
    ],
)
def test_als_converges_to_closed_form_optimum_for_any_id_type(spark, id_type, rename):
    """On a fully observed 6x6 matrix, the optimum shrinks each singular value by 6 * reg_param."""
    rows = [
        (rename(u), rename(i), planted_rating(u, i))
        for u, i in product(range(6), range(6))
    ]
    ratings = make_ratings_df(spark, rows, id_type)
    model = Als(rank=3, iterations=30, reg_param=0.25)(ratings)
    predictions = {row[:2]: row.prediction for row in model.predict(ratings).collect()}
    first_user_predictions = [predictions[rename(0), rename(item)] for item in range(6)]
    assert first_user_predictions == pytest.approx(
        [4.125, 2, 2.875, 2.625, 3.5, 1.375], abs=1e-4
    )
    assert compute_rmse(model, ratings) == pytest.approx(3**0.5 / 4, abs=1e-4)


def test_dataframe_fallback_matches_spark_als_above_block_limit(spark, monkeypatch):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS)
    trainer = Als(rank=3, iterations=3, blocks=2)
    spark_model = trainer(ratings)
    monkeypatch.setattr(als, "_MAX_BLOCK_RATINGS", 100)
    for actual, expected in zip(
        collect_factor_vectors(trainer(ratings)), collect_factor_vectors(spark_model)
    ):
        assert_same_vectors(actual, expected, 10 * FLOAT32_TOLERANCE)


def test_fit_is_independent_of_cluster_parallelism(spark, monkeypatch):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS * 20)
    fits = []
    for cores, parallel_fits in ((4, 1), (1000, 2), (5000, 8)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = GridSearch(
            als_grid((50,), (1,), (0.1, 5.0)), parallel_fits=parallel_fits
        )(ratings)
        fits.append((model.notes["blocks"], rows_of(model.vectors())))
    assert fits[0][0] > 1
    assert fits[0] == fits[1] == fits[2]


@pytest.mark.parametrize(
    ("n_ratings", "rank", "blocks"),
    [(0, 50, 1), (8e6, 50, 32), (5e10, 1, 1024), (5e10, 200, 1024)],
)
def test_block_count_scales_with_data_up_to_spark_als_limit(n_ratings, rank, blocks):
    assert Als(rank).blocks_for(SimpleNamespace(n_ratings=n_ratings, n_ids=0)) == blocks


def test_key_profile_is_cached_per_dataframe(spark):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS)
    assert KeyProfile.shared(ratings, "user_id") is KeyProfile.shared(
        ratings, "user_id"
    )
    assert KeyProfile.shared(ratings.limit(5), "user_id").n_rows == 5


def test_model_survives_cache_eviction(spark):
    model = Als(rank=3, iterations=12)(make_ratings_df(spark, SYNTHETIC_RATINGS))
    expected = rows_of(model.vectors())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert rows_of(model.vectors()) == expected


def test_fit_shards_hot_keys_and_matches_standard_als(spark, monkeypatch):
    rng = Random(1)
    pairs = [(rng.randrange(200), rng.randrange(60)) for _ in range(3000)]
    pairs += [(user, 0) for user in range(200)] * 8 + [
        (0, item) for item in range(60)
    ] * 20
    ratings = make_ratings_df(spark, [(*pair, planted_rating(*pair)) for pair in pairs])
    trainer = Als(rank=4, iterations=3, reg_param=0.05, blocks=2)
    spark_model = trainer(ratings)
    users = as_vectors(to_pandas(trainer.starting_users(AlsInput.of(ratings)).rows))
    for _ in range(3):
        items = solve_side(to_pandas(ratings), "item_id", users, 0.05)
        users = solve_side(to_pandas(ratings), "user_id", items, 0.05)

    def size_limited_equation_terms(groups, vectors):
        if groups.sizes.max() >= 500:
            raise MemoryError("A task was given a whole hot id")
        return equation_terms(groups, vectors)

    monkeypatch.setattr(matrix_rows, "equation_terms", size_limited_equation_terms)
    with settings(spark, make_large_scale_settings(task_rows=400)):
        sharded_factors = collect_factor_vectors(trainer(ratings))
    for actual, numpy_factors, spark_factors in zip(
        sharded_factors, (users, items), collect_factor_vectors(spark_model)
    ):
        assert_same_vectors(actual, numpy_factors)
        assert_same_vectors(actual, spark_factors, 10 * FLOAT32_TOLERANCE)


def test_small_catalog_is_solved_without_shuffling_a_vector_per_rating(spark):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS)
    rng = np.random.default_rng(3)
    users = dict(enumerate(rng.normal(size=(25, 3))))
    with settings(spark, make_large_scale_settings(task_rows=200)):
        [user_factors] = VectorTable.measure(make_factors_df(spark, users))
        item_factors = (
            matrix_rows.MatrixRows(ratings, "item_id").solve(user_factors, 0.1).rows
        )
        assert not re.search(
            r"Exchange\nInput.*rating#.*vector#", get_physical_plan(item_factors)
        )
        expected = solve_side(to_pandas(ratings), "item_id", users, 0.1)
        assert_same_vectors(as_vectors(to_pandas(item_factors)), expected)


def test_strided_ids_are_distributed_evenly_across_blocks(spark):
    encoded = AlsInput.of(
        make_ratings_df(spark, [(n * 4096, n * 8, 1.0) for n in range(800)])
    ).coded
    for key in ("user_id", "item_id"):
        assert (to_pandas(encoded)[key] % 8).value_counts().max() < 140


def test_implicit_user_factors_satisfy_normal_equations(spark, either_way):
    interactions = np.random.default_rng(2).random((60, 15)) < 0.25
    interactions[:, 0] = True
    pairs = [(int(user), int(item), 1.0) for user, item in np.argwhere(interactions)]
    users, items = collect_factor_vectors(
        Als(3, 4, 0.1, implicit_alpha=5.0)(make_ratings_df(spark, pairs))
    )
    design_matrix = np.array([items[item] for item in range(15)])
    for user, preferences in enumerate(interactions):
        neg_gradient = design_matrix.T @ (
            (1 + 5.0 * preferences) * (preferences - design_matrix @ users[user])
        )
        np.testing.assert_allclose(
            neg_gradient, 0.1 * preferences.sum() * users[user], atol=1e-4
        )


def test_model_trained_on_empty_ratings_predicts_null(spark):
    model = Als(rank=2)(make_ratings_df(spark, []))
    assert rows_of(model.predict(make_ratings_df(spark, [(1, 1, 1.0)]))) == [
        (1, 1, 1.0, None)
    ]


def test_grid_search_selects_first_best_trial_without_refitting(spark):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS)
    rounded_metric = Metric(
        "coarse", lambda a, p: -F.round(RMSE.aggregate(a, p), 3), larger_is_better=True
    )
    model = GridSearch(als_grid((1, 3, 3), (6,), (0.02,)), metric=rounded_metric)(
        ratings
    )
    trials = get_tuning_trials(spark, model).collect()
    assert [trial.chosen for trial in trials] == [False, True, False]
    train, validation = validation_split(ratings)
    assert -trials[1].validation_value == pytest.approx(
        compute_rmse(model, validation), abs=1e-3
    )
    users, items = collect_factor_vectors(model)
    expected = solve_side(to_pandas(train), "user_id", items, 0.02)
    assert_same_vectors(users, expected, FLOAT32_TOLERANCE)


def test_grid_search_refit_includes_validation_rows(spark):
    ratings = make_ratings_df(spark, SYNTHETIC_RATINGS)
    users, items = collect_factor_vectors(
        GridSearch(als_grid((3,), (3,), (0.02,)), refit=True)(ratings)
    )
    expected = solve_side(to_pandas(ratings), "user_id", items, 0.02)
    assert_same_vectors(users, expected, FLOAT32_TOLERANCE)


def test_grid_search_raises_on_empty_grid_or_unscorable_validation_set(spark):
    with pytest.raises(ValueError, match="no settings"):
        GridSearch(als_grid((10,), (), (0.1,)))
    disjoint_ratings = make_ratings_df(spark, [(n, n, 1.0) for n in range(50)])
    with pytest.raises(ValueError, match="No setting could be judged"):
        GridSearch(als_grid((1,), (1,), (0.1,)))(disjoint_ratings)


def test_baselines_fall_back_to_global_mean(spark, either_way):
    ratings = make_ratings_df(spark, [(1, 10, 5.0), (2, 10, 4.0), (1, 20, 0.0)])
    test_ratings = make_ratings_df(spark, [(8, 10, 0.0), (9, 99, 0.0)])
    assert [
        row[-1] for row in rows_of(fit_item_means(ratings).predict(test_ratings))
    ] == [4.5, 3.0]
    biases = fit_biases(ratings, iterations=1, damping=1.0)
    assert [row[-1] for row in rows_of(biases.predict(test_ratings))] == [4.0, 3.0]


NEW_RATINGS = [
    (1, 10, 5.0),
    (7, 10, 2.0),
    (7, 50, 4.0),
    (8, 50, 1.0),
    (8, 60, 3.0),
    (2, 70, 3.0),
]


def test_fold_in_and_refresh_save_complete_models(spark, tmp_path):
    model = make_toy_model(spark)
    ratings = make_ratings_df(spark, NEW_RATINGS)
    base_dir = str(tmp_path)
    users, items = collect_factor_vectors(model)
    ratings_pdf = pd.DataFrame(NEW_RATINGS, columns=ratings.columns)

    updates.fold_in_users(model, ratings, base_dir)
    saved_users, saved_items = collect_factor_vectors(
        load_model(spark, model_path(base_dir))
    )
    assert_same_vectors(
        saved_users, solve_side(ratings_pdf, "user_id", items, 0.1) | users
    )
    assert_same_vectors(saved_items, items)

    reloaded_model = save_and_reload(spark, model, model_path(base_dir))
    assert updates.refresh_items(reloaded_model, ratings, base_dir).count() == 5
    saved_users, saved_items = collect_factor_vectors(
        load_model(spark, model_path(base_dir))
    )
    assert_same_vectors(saved_users, users)
    assert_same_vectors(
        saved_items, items | solve_side(ratings_pdf, "item_id", users, 0.1)
    )


def test_interrupted_warm_start_resumes_from_last_completed_iteration(
    spark, tmp_path, monkeypatch
):
    model = make_toy_model(spark)
    ratings = make_ratings_df(spark, NEW_RATINGS)
    uninterrupted = updates.continue_training(
        model, ratings, f"{tmp_path}/a", "run", iterations=3
    )
    original_iteration = updates.als_iteration
    calls = []

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return original_iteration(*args)

    monkeypatch.setattr(updates, "als_iteration", fail_on_third_call)
    with pytest.raises(InterruptedError):
        updates.continue_training(model, ratings, f"{tmp_path}/b", "run", iterations=3)
    resumed = updates.continue_training(
        model, ratings, f"{tmp_path}/b", "run", iterations=3
    )
    assert len(calls) == 4
    for actual, expected in zip(
        collect_factor_vectors(resumed), collect_factor_vectors(uninterrupted)
    ):
        assert_same_vectors(actual, expected)
