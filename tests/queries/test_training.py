"""Fitted factors are not unique, so these tests check invariants and holdout accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tasteloom.queries import ingestion, training
from tasteloom.queries.sql_parts import (
    GAME_REVIEWS_SQL,
    VALID_RATINGS_SQL,
    parsed_ratings_sql,
)
from tests.brute_force import as_vectors, rmse
from tests.support import to_pandas, run_sql, parametrize_queries

PAIR_KEYS = ["user_id", "item_id"]


def assert_fraction_close(
    mask: pd.Series, fraction: float, standard_errors: float = 5
) -> None:
    assert abs(mask.mean() - fraction) <= standard_errors * np.sqrt(
        fraction * (1 - fraction) / len(mask)
    )


def assert_same_lines(df: pd.DataFrame, source_lines: pd.DataFrame) -> None:
    actual = df[source_lines.columns].sort_values("line_id", ignore_index=True)
    expected = source_lines.sort_values("line_id", ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected)


def has_known_ids(df: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    return df.user_id.isin(train.user_id) & df.item_id.isin(train.item_id)


def check_holdout_error(scored: pd.DataFrame, at_most: float, from_rows: int) -> float:
    """Check a training job's split and prediction coverage, and return its test RMSE.

    With at least ``from_rows`` rows, the test RMSE must also be above the training RMSE
    and below ``at_most`` times the RMSE of the global mean baseline.
    """
    splits = scored.groupby(PAIR_KEYS).side
    assert (splits.nunique() == 1).all()
    assert_fraction_close(splits.first() == "test", 0.2)
    train = scored[scored.side == "train"]
    test = scored[scored.side == "test"].dropna(subset="prediction")
    assert (scored.prediction.notna() == has_known_ids(scored, train)).all()
    test_rmse = rmse(test.prediction - test.rating)
    if len(scored) >= from_rows:
        assert rmse(train.prediction - train.rating) < test_rmse
        assert test_rmse < at_most * rmse(train.rating.mean() - test.rating)
    return test_rmse


@pytest.mark.parametrize(
    ("query", "domain", "at_most", "any_folder"),
    [
        (training.train_movies_v1, "movies", 0.75, "standard"),
        (training.train_movies_v2, "movies", 0.85, "standard"),
        (training.train_movies_v2, "movies", 0.85, "odd"),
        (training.train_books_v1, "books", 0.75, "standard"),
        (training.train_restaurants_v1, "restaurants", 0.9, "standard"),
    ],
    indirect=["any_folder"],
)
def test_presets_outperform_mean_baseline(result, any_folder, query, domain, at_most):
    scored = to_pandas(result)
    assert_same_lines(
        scored, to_pandas(run_sql(any_folder, parsed_ratings_sql(domain)))
    )
    np.testing.assert_allclose(
        scored.test_rmse, check_holdout_error(scored, at_most, from_rows=5000)
    )


@parametrize_queries(training.train_games_text_ids)
def test_model_with_string_ids_outperforms_mean_baseline(result, folder):
    scored = to_pandas(result)
    assert_same_lines(scored, to_pandas(run_sql(folder, GAME_REVIEWS_SQL)))
    renamed = scored.rename(
        columns={"reviewer": "user_id", "game": "item_id", "stars": "rating"}
    )
    check_holdout_error(renamed, at_most=0.7, from_rows=2000)


@pytest.mark.parametrize(
    ("query", "domain", "metric", "at_most", "grid"),
    [
        (
            training.train_movies_v3_tuned,
            "movies",
            "rmse",
            0.8,
            {
                "als_rank": (10, 20, 25),
                "iterations": (5, 10, 20),
                "reg_param": (0.01, 0.05, 0.1),
            },
        ),
        (
            training.tune_books_by_mae,
            "books",
            "mae",
            0.55,
            {"als_rank": (10, 20), "reg_param": (0.05, 0.1)},
        ),
    ],
)
def test_tuning_selects_lowest_validation_error(
    result, folder, query, domain, metric, at_most, grid
):
    trials = to_pandas(result).sort_values("grid_idx", ignore_index=True)
    ratings = to_pandas(run_sql(folder, parsed_ratings_sql(domain))).rating
    assert list(trials.grid_idx) == list(range(len(trials)))
    assert list(trials[list(grid)].itertuples(index=False)) == list(
        product(*grid.values())
    )
    assert (trials.n_ratings == len(ratings)).all()
    assert list(trials.index[trials.chosen]) == [
        trials[f"validation_{metric}"].idxmin()
    ]
    assert (trials[f"test_{metric}"].notna() == trials.chosen).all()
    if len(ratings) >= 5000:
        assert trials[f"test_{metric}"].max() < at_most * ratings.std(ddof=0)


@parametrize_queries(training.retrain_and_free_storage)
def test_storage_does_not_grow_with_the_number_of_jobs(result, folder):
    jobs = to_pandas(result)
    ratings = to_pandas(run_sql(folder, parsed_ratings_sql("movies"))).rating
    assert list(jobs.job) == ["train", "test"] * 2
    assert list(jobs.als_rank) == [50, 50, 20, 20]
    assert list(jobs.n_ratings) == list(jobs.stored_ratings) == [len(ratings)] * 4
    assert list(jobs.stored_vectors) == list(jobs.n_vectors)
    if len(ratings) >= 5000:
        for holdout_rmse, full_data_rmse in zip(jobs.rmse[::2], jobs.rmse[1::2]):
            assert full_data_rmse < holdout_rmse < 0.85 * ratings.std(ddof=0)


@parametrize_queries(training.train_then_recommend_books)
def test_recommended_books_are_highly_rated(result, folder):
    recs = to_pandas(result).sort_values("rec_rank")
    ratings = to_pandas(run_sql(folder, parsed_ratings_sql("books")))
    assert set(recs.user_id) == set(ratings.user_id)
    assert set(recs.item_id) <= set(ratings.item_id)
    assert not recs.duplicated(PAIR_KEYS).any()
    for _, user_recs in recs.groupby("user_id"):
        assert list(user_recs.rec_rank) == list(range(1, 11))
        assert user_recs.score.is_monotonic_decreasing
    rated_recs = ratings.merge(recs, on=PAIR_KEYS)
    if len(rated_recs) >= 500:
        assert rated_recs.rating.mean() >= ratings.rating.mean() + 0.8
        assert rmse(rated_recs.score - rated_recs.rating) < 0.9


@parametrize_queries(training.recommend_games_by_name)
def test_recommended_games_are_highly_rated(result, folder):
    recs = to_pandas(result)
    reviews = to_pandas(run_sql(folder, GAME_REVIEWS_SQL))
    assert recs.groupby("reviewer").game.nunique().to_dict() == dict.fromkeys(
        reviews.reviewer, 10
    )
    assert set(recs.game) <= set(reviews.game)
    rated_recs = reviews.merge(recs)
    assert rated_recs.stars.mean() > reviews.stars.mean()
    assert rmse(rated_recs.score - rated_recs.stars) < 0.5 * reviews.stars.std()


@parametrize_queries(training.compare_with_baselines)
def test_complex_models_outperform_simpler_baselines_on_holdout(result, folder):
    report = to_pandas(result).set_index("model")
    assert report.n_common.nunique() == 1
    assert (
        report.n_scored["item_means"]
        >= report.n_scored["factors"]
        == report.n_common["factors"]
    )
    assert list(report.index[report.chosen]) == [report.common_rmse.idxmin()]
    if report.n_common["factors"] >= 5000:
        assert report.common_rmse[
            ["item_means", "biases", "factors"]
        ].is_monotonic_decreasing


@parametrize_queries(training.als_fit_factors)
def test_fitted_user_vectors_are_optimal(result, any_folder, odd_folder):
    fitted = to_pandas(result)
    ratings = to_pandas(run_sql(any_folder, VALID_RATINGS_SQL))
    matrices = []
    for side in ("user", "item"):
        side_factors = fitted[fitted.side == side]
        ids = ratings[f"{side}_id"]
        assert side_factors.id.is_unique
        assert (
            dict(zip(side_factors.id, side_factors.n_ratings))
            == ids.value_counts().to_dict()
        )
        matrices.append(np.stack(ids.map(as_vectors(side_factors))))
    user_factors, item_factors = matrices
    residuals = ratings.rating.to_numpy() - (user_factors * item_factors).sum(axis=1)
    gradient_terms = pd.DataFrame(
        residuals[:, None] * item_factors - 0.05 * user_factors
    )
    gradients = gradient_terms.groupby(ratings.user_id).mean()
    assert gradients.abs().max(axis=None) < 1e-3
    # Ratings in the edge-case tables are pure noise, so use a looser threshold for them.
    assert rmse(residuals) < (
        1 if any_folder == odd_folder else 0.55
    ) * ratings.rating.std(ddof=0)


@parametrize_queries(training.als_cross_validation)
def test_cross_validation_makes_out_of_fold_predictions(result, folder):
    scored = to_pandas(result)
    assert_same_lines(scored, to_pandas(run_sql(folder, parsed_ratings_sql("books"))))
    folds = scored.groupby(PAIR_KEYS).fold
    assert (folds.nunique() == 1).all()
    for fold in range(5):
        assert_fraction_close(folds.first() == fold, 0.2)
        test = scored[scored.fold == fold]
        train = scored[scored.fold != fold]
        assert (test.prediction.notna() == has_known_ids(test, train)).all()
        expected_rmse = rmse(test.prediction - test.rating)
        np.testing.assert_allclose(test.fold_rmse, expected_rmse)
        if len(scored) >= 5000:
            assert 0.45 < expected_rmse / scored.rating.std(ddof=0) < 0.75


@parametrize_queries(training.als_backtest_by_quarter)
def test_backtest_trains_only_on_data_before_cutoff(result, folder):
    quarters = to_pandas(result)
    ratings = to_pandas(run_sql(folder, VALID_RATINGS_SQL))
    assert list(map(str, quarters.cutoff)) == ["2024-04-01", "2024-07-01", "2024-10-01"]
    for quarter in quarters.itertuples():
        start = pd.Timestamp(quarter.cutoff, tz="UTC")
        train = ratings[ratings.rated_at < start]
        test = ratings[
            ratings.rated_at.between(start, start + pd.DateOffset(months=3), "left")
        ]
        scored = test[has_known_ids(test, train)]
        assert (quarter.n_train, quarter.n_test) == (len(train), len(test))
        assert quarter.n_scored == len(scored)
        assert quarter.baseline_rmse == pytest.approx(
            rmse(scored.rating - train.rating.mean())
        )
        if len(train) >= 15000:
            assert 0.45 < quarter.rmse / quarter.baseline_rmse < 0.85


@parametrize_queries(training.bias_baseline)
def test_biases_follow_their_update_rule(result, any_folder):
    fitted = to_pandas(result)
    ratings = to_pandas(run_sql(any_folder, VALID_RATINGS_SQL))
    global_mean = ratings.rating.mean()
    biases = {}
    other_bias = 0.0
    for side in ("item", "user") * 10:
        residuals = (ratings.rating - global_mean - other_bias).groupby(
            ratings[f"{side}_id"]
        )
        biases[side] = residuals.sum() / (residuals.size() + 10)
        other_bias = ratings[f"{side}_id"].map(biases[side])
    np.testing.assert_allclose(fitted.global_mean, global_mean)
    for side, expected in biases.items():
        actual = fitted[fitted.side == side].sort_values("id")
        assert (
            dict(zip(actual.id, actual.n_ratings))
            == ratings[f"{side}_id"].value_counts().to_dict()
        )
        np.testing.assert_allclose(actual.bias, expected, atol=1e-10)


@parametrize_queries(ingestion.split_train_validation_test)
def test_three_way_split_preserves_rows_and_matches_target_fractions(result, folder):
    pairs = to_pandas(result)
    ratings = to_pandas(run_sql(folder, VALID_RATINGS_SQL))
    assert not pairs.duplicated(PAIR_KEYS).any()
    assert (
        pairs.set_index(PAIR_KEYS).n_rows.to_dict()
        == ratings.groupby(PAIR_KEYS).size().to_dict()
    )
    large_groups = [
        group
        for key in PAIR_KEYS
        for _, group in pairs.groupby(key)
        if len(group) >= 200
    ]
    for split, fraction in {"fit": 0.72, "validation": 0.08, "test": 0.2}.items():
        assert_fraction_close(pairs.side == split, fraction)
        for group in large_groups:
            assert_fraction_close(group.side == split, fraction, standard_errors=6)
