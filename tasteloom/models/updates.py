"""Incremental updates to a factor model from new ratings, without retraining from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tasteloom.models.catalog_updates import CatalogUpdate
from tasteloom.models.factors import FactorModel
from tasteloom.models.store import (
    checkpoint_path,
    load_factor_model,
    model_path,
    save_and_reload,
    save_model,
    load_model_notes,
)
from tasteloom.operators.matrix_rows import MatrixRows, both_sides
from tasteloom.session import materialize


def fold_in_users(
    model: FactorModel, ratings: DataFrame, base_path: str, reg_param: float = 0.1
) -> DataFrame:
    """Fold new users into the model, save it, and return their ``id`` and ``features``.

    Each new vector is solved from the user's ratings of known items. Existing ones are unchanged.
    """
    new_user_ratings = model.users.flag(ratings, "user_id", "known").filter(
        ~col("known")
    )
    new_users = (
        MatrixRows(new_user_ratings, "user_id")
        .solve(model.items, reg_param)
        .materialized()
    )
    updated_model = FactorModel(model.users.updated_with(new_users), model.items)
    save_model(ratings.sparkSession, updated_model, model_path(base_path))
    return new_users.rows


def refresh_items(
    model: FactorModel, ratings: DataFrame, base_path: str, reg_param: float = 0.1
) -> DataFrame:
    """Solve every rated item against the fixed user vectors, and save the model.

    Returns each item's ``id``, ``features`` and ``status``: ``updated``, ``new``, or ``kept`` if
    no known user rated it.
    """
    solved = MatrixRows(ratings, "item_id").solve(model.users, reg_param).materialized()
    items = model.items.updated_with(solved)
    flagged = model.items.flag(solved.flag(items.rows, "id", "solved"), "id", "known")
    status = when(~col("solved"), "kept").when(col("known"), "updated").otherwise("new")
    # Materialize first: the report reads the old model's files, which the save may delete.
    report = materialize(flagged.select("id", "features", status.alias("status")))
    updated_model = FactorModel(model.users, items.with_rows(report))
    save_model(ratings.sparkSession, updated_model, model_path(base_path))
    return report


def continue_training(
    model: FactorModel,
    ratings: DataFrame,
    base_path: str,
    run_name: str,
    iterations: int = 5,
    reg_param: float = 0.1,
) -> FactorModel:
    """Run more ALS iterations from the model's vectors, items first, and save the result.

    A new id gets a vector once a rating links it to a user or item that has one. Each iteration
    is checkpointed under ``<base>/checkpoint/<run_name>``, and a call with the same ``run_name``
    resumes from the latest checkpoint.
    """
    spark = ratings.sparkSession
    checkpoint_dir = f"{checkpoint_path(base_path)}/{run_name}"
    iterations_done = (load_model_notes(spark, checkpoint_dir) or {}).get(
        "iterations_done", 0
    )
    if iterations_done:
        model = load_factor_model(spark, checkpoint_dir)
    by_user, by_item = both_sides(ratings)
    for iteration in range(iterations_done + 1, iterations + 1):
        updated_model = als_iteration(model, by_user, by_item, reg_param)
        model = save_and_reload(
            spark, updated_model.noting(iterations_done=iteration), checkpoint_dir
        )
    return save_and_reload(spark, model, model_path(base_path))


def retrain_briefly(
    model: FactorModel, ratings: DataFrame, iterations: int = 2, reg_param: float = 0.05
) -> FactorModel:
    """Run a few warm-start ALS iterations without saving progress or the resulting model."""
    catalog_update = CatalogUpdate(model, ratings)
    if catalog_update.applies:
        return catalog_update.run(iterations, reg_param)
    by_user, by_item = both_sides(ratings)
    for _ in range(iterations):
        model = als_iteration(model, by_user, by_item, reg_param)
        model = FactorModel(model.users.materialized(), model.items)
    return model


def als_iteration(
    model: FactorModel, by_user: MatrixRows, by_item: MatrixRows, reg_param: float
) -> FactorModel:
    """Solve all items, then all users. An id without usable ratings keeps its vector."""
    items = model.items.updated_with(
        by_item.solve(model.users, reg_param)
    ).materialized()
    return FactorModel(model.users.updated_with(by_user.solve(items, reg_param)), items)
