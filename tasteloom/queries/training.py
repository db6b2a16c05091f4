"""Queries that train models from scratch, mostly through the end-to-end training job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tasteloom.evaluation.comparison import promote_best
from tasteloom.evaluation.resampling import backtest, cross_validate
from tasteloom.functions.metrics import MAE
from tasteloom.models.baselines import fit_biases, fit_item_means
from tasteloom.models.factors import union_sides
from tasteloom.models.store import load_factor_model, model_path, save_and_reload
from tasteloom.models.tuning import GridSearch, als_grid, get_tuning_trials
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.splits import random_split
from tasteloom.plans.algorithms import LIGHT_ALS, Algorithm, register_algorithm
from tasteloom.plans.games import register_game_algorithms
from tasteloom.plans.jobs import TrainingResult, publish_lists, run_test, run_training
from tasteloom.plans.storage import get_storage_usage
from tasteloom.queries.sql_parts import GAME_REVIEWS_SQL
from tasteloom.queries.tables import Tables
from tasteloom.session import (
    map_concurrently,
    materialize,
    create_small_df,
    work_folder,
)
from tasteloom.sources.parsers import BOOK_PARSER

_GAME_COLUMNS = {"user_id": "reviewer", "item_id": "game", "rating": "stars"}


def _train(
    spark: SparkSession, sf_dir: str, algorithm: str, table: str, **options
) -> TrainingResult:
    return run_training(
        spark,
        algorithm,
        Tables(spark, sf_dir).path(table),
        work_folder(spark, algorithm),
        line_format="parquet",
        on_malformed="set_aside",
        **options,
    )


def _with_test_rmse(result: TrainingResult) -> DataFrame:
    return result.predictions().withColumn(
        "test_rmse", lit(result.test_error).cast("double")
    )


def _trials_with_test_error(spark: SparkSession, result: TrainingResult) -> DataFrame:
    metric_name = result.algorithm.metric.name
    n_ratings = result.split.train.union(result.split.test).count()
    return get_tuning_trials(spark, result.model).select(
        "grid_idx",
        "als_rank",
        "iterations",
        "reg_param",
        lit(n_ratings).cast("long").alias("n_ratings"),
        col("validation_value").alias(f"validation_{metric_name}"),
        "chosen",
        when(col("chosen"), result.test_error)
        .cast("double")
        .alias(f"test_{metric_name}"),
    )


def train_movies_v1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the standard movie model and return all ratings with predictions and test RMSE."""
    return _with_test_rmse(_train(spark, sf_dir, "movielens-v1", "movie_lines"))


def train_movies_v2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the lightweight movie model and return all ratings with predictions and test RMSE."""
    return _with_test_rmse(_train(spark, sf_dir, "movielens-v2", "movie_lines"))


def train_movies_v3_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search 27 movie models and return validation errors and the best model's test error."""
    return _trials_with_test_error(
        spark, _train(spark, sf_dir, "movielens-v3", "movie_lines")
    )


def train_books_v1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the book model and return all ratings with predictions and test RMSE."""
    return _with_test_rmse(_train(spark, sf_dir, "books-v1", "book_lines"))


def train_restaurants_v1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the restaurant model and return all ratings with predictions and test RMSE."""
    return _with_test_rmse(_train(spark, sf_dir, "restaurants-v1", "restaurant_lines"))


def train_then_recommend_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model from raw book lines, then publish each user's top 10 books."""
    base_path = _train(
        spark, sf_dir, "books-v1", "book_lines", hold_out=False
    ).base_path
    return publish_lists(spark, base_path, f"{base_path}/lists").lists


def retrain_and_free_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and test two movie models in one base path, reporting storage usage after each job."""
    input_path = Tables(spark, sf_dir).path("movie_lines")
    base_path = work_folder(spark, "retrained")
    options = {"line_format": "parquet", "on_malformed": "set_aside"}
    rows = []

    def record_job_metrics(job: str, n_ratings: int, rmse: float | None) -> None:
        model = load_factor_model(spark, model_path(base_path))
        model_dims = (model.rank, model.users.max_rows + model.items.max_rows)
        rows.append(
            (
                len(rows) + 1,
                job,
                n_ratings,
                *model_dims,
                *get_storage_usage(spark, base_path),
                rmse,
            )
        )

    for algorithm in ("movielens-v1", "movielens-v2"):
        result = run_training(spark, algorithm, input_path, base_path, **options)
        record_job_metrics(
            "train",
            result.split.train.union(result.split.test).count(),
            result.test_error,
        )
        test_metrics = run_test(
            spark, algorithm, input_path, base_path, **options
        ).first()
        record_job_metrics("test", test_metrics.n_input, test_metrics.rmse)
    return create_small_df(
        spark,
        rows,
        "run_no int, job string, n_ratings bigint, als_rank int, n_vectors bigint, "
        "stored_vectors bigint, stored_ratings bigint, rmse double",
    )


def tune_books_by_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune a book model by MAE over a custom parameter grid and refit the best model."""
    search = GridSearch(als_grid((10, 20), (10,), (0.05, 0.1)), metric=MAE, refit=True)
    register_algorithm("books-tuned", Algorithm(BOOK_PARSER, search, metric=MAE))
    result = _train(spark, sf_dir, "books-tuned", "book_lines")
    return _trials_with_test_error(spark, result).drop("iterations")


def train_games_text_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a factor model on string user and item IDs and return all reviews with predictions."""
    register_game_algorithms()
    result = _train(spark, sf_dir, "games-v1", "game_review_lines")
    return result.predictions().withColumnsRenamed(_GAME_COLUMNS)


def recommend_games_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on JSON reviews and publish each user's top 10 games with the original string IDs."""
    register_game_algorithms()
    base_path = _train(
        spark, sf_dir, "games-v1", "game_review_lines", hold_out=False
    ).base_path
    published = publish_lists(spark, base_path, f"{base_path}/lists")
    return published.lists.withColumnsRenamed(_GAME_COLUMNS)


def custom_domain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a custom parser, splitter, trainer and tester and return test predictions with MAE."""
    register_game_algorithms()
    result = _train(spark, sf_dir, "games-mean", "game_review_lines")
    predictions = result.algorithm.tester(result.model, result.split.test)
    mae = lit(result.test_error).cast("double")
    return predictions.withColumnsRenamed(_GAME_COLUMNS).withColumn("mae", mae)


HELD_OUT_GAME_PREDICTIONS_SQL = f"""
    WITH reviews AS (
        SELECT *, count(*) OVER own > 1 AND line_id = max(line_id) OVER own AS held
        FROM ({GAME_REVIEWS_SQL}) WINDOW own AS (PARTITION BY reviewer)),
    predicted AS (
        SELECT *, coalesce(avg(stars) FILTER (NOT held) OVER (PARTITION BY game),
                           avg(stars) FILTER (NOT held) OVER ()) AS prediction
        FROM reviews)
    SELECT line_id, reviewer, game, stars, prediction, avg(abs(stars - prediction)) OVER () AS mae
    FROM predicted WHERE held
"""


def als_fit_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit lightweight ALS on the full rating feed and return factors and rating counts per ID."""
    ratings = Tables(spark, sf_dir).ratings()
    user_ids, item_ids = (ratings.select(col(key).alias("id")) for key in PAIR_KEYS)
    counts = (
        union_sides(user_ids, item_ids)
        .groupBy("side", "id")
        .agg(count("*").alias("n_ratings"))
    )
    return counts.join(LIGHT_ALS(ratings).vectors(), ["side", "id"])


def als_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five-fold cross-validation on book ratings and return predictions with per-fold RMSE."""
    predictions = cross_validate(
        materialize(Tables(spark, sf_dir).parsed("books")), LIGHT_ALS
    )
    return predictions.select(
        "line_id", *PAIR_KEYS, "rating", "fold", "prediction", "fold_rmse"
    )


def als_backtest_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest quarterly retraining over 2024 against a mean-rating baseline."""
    cutoffs = [date(2024, month, 1) for month in (4, 7, 10)]
    return backtest(Tables(spark, sf_dir).ratings(), LIGHT_ALS, cutoffs)


def bias_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a bias baseline and return its user biases, item biases and global mean."""
    fitted_model = fit_biases(Tables(spark, sf_dir).ratings())
    model = save_and_reload(
        spark, fitted_model, model_path(work_folder(spark, "biases"))
    )
    global_mean = lit(model.global_mean).cast("double")
    return union_sides(model.users, model.items).withColumn("global_mean", global_mean)


def compare_with_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ALS with the item-mean and bias baselines on test error and promote the best."""
    train, test = random_split(Tables(spark, sf_dir).ratings())
    trainers = {
        "item_means": fit_item_means,
        "biases": fit_biases,
        "factors": LIGHT_ALS,
    }
    models = map_concurrently(spark, lambda trainer: trainer(train), trainers.values())
    return promote_best(
        dict(zip(trainers, models)), test, work_folder(spark, "baselines")
    )
