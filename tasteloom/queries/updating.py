"""Queries that update the current movie model from the ratings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.models.factors import explode_features
from tasteloom.models.updates import continue_training, fold_in_users, refresh_items
from tasteloom.queries.tables import Tables
from tasteloom.session import work_folder


def fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factor vectors for users added after training, without refitting the model."""
    tables = Tables(spark, sf_dir)
    new_users = fold_in_users(
        tables.model(), tables.ratings(), work_folder(spark, "fold-in")
    )
    return explode_features(new_users.withColumnRenamed("id", "user_id"))


def refresh_item_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute item vectors from the feed and return all of them, including new items."""
    tables = Tables(spark, sf_dir)
    items = refresh_items(
        tables.model(), tables.ratings(), work_folder(spark, "item-refresh")
    )
    return explode_features(items.withColumnRenamed("id", "item_id"))


def als_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five more ALS iterations on the feed and return all vectors. The run is resumable."""
    tables = Tables(spark, sf_dir)
    base_path = work_folder(spark, "warm-start")
    model = continue_training(
        tables.model(), tables.ratings(), base_path, run_name="warm-start"
    )
    return explode_features(model.vectors())
