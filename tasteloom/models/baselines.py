"""Baseline models used as benchmarks and fallbacks for factor models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from tasteloom.limits import Limits
from tasteloom.models.base import Model
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import KeyProfile, lookup_join
from tasteloom.session import materialize


@dataclass(frozen=True)
class ItemMeans(Model):
    """Predicts an item's mean rating, falling back to the global mean for unrated items.

    ``items`` has the columns ``item_id`` and ``item_mean``.
    """

    kind = "item-means"

    items: DataFrame
    global_mean: float | None

    def with_means(self, rows: DataFrame) -> DataFrame:
        """Add the ``item_mean`` (null for unknown items) and ``global_mean`` columns."""
        joined = lookup_join(rows, self.items, "item_id", "left")
        return joined.withColumn("global_mean", lit(self.global_mean).cast("double"))

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        prediction = coalesce("item_mean", "global_mean").alias(name)
        return self.with_means(rows).select(*rows.columns, prediction)

    def tables(self) -> dict[str, DataFrame]:
        return {"items": self.items}

    def values(self) -> dict[str, Any]:
        return {"global_mean": self.global_mean}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], values: Mapping[str, Any]
    ) -> ItemMeans:
        return cls(**tables, **values)


def fit_item_means(ratings: DataFrame, damping: float = 0.0) -> ItemMeans:
    """Compute item means, smoothed with ``damping`` pseudo-ratings at the global mean."""
    totals = materialize(
        ratings.groupBy("item_id").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    mean = _global_mean(totals)
    item_mean = (col("total") + damping * lit(mean)) / (col("n") + damping)
    return ItemMeans(totals.select("item_id", item_mean.alias("item_mean")), mean)


@dataclass(frozen=True)
class BiasModel(Model):
    """Predicts the global mean plus the user and item biases. Unknown ids have a bias of 0.

    ``users`` and ``items`` have the columns ``id``, ``n_ratings`` and ``bias``.
    """

    kind = "biases"

    users: DataFrame
    items: DataFrame
    global_mean: float | None

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        joined, prediction = rows, lit(self.global_mean)
        for key, table in zip(PAIR_KEYS, (self.users, self.items)):
            biases = table.select("id", "bias").toDF(key, f"{key}_bias")
            joined = lookup_join(joined, biases, key, "left")
            prediction += zeroifnull(f"{key}_bias")
        return joined.select(*rows.columns, prediction.alias(name))

    def tables(self) -> dict[str, DataFrame]:
        return {"users": self.users, "items": self.items}

    def values(self) -> dict[str, Any]:
        return {"global_mean": self.global_mean}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], values: Mapping[str, Any]
    ) -> BiasModel:
        return cls(**tables, **values)


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> BiasModel:
    """Alternately set item and user biases to their damped mean residuals (Koren 2010)."""
    if iterations < 1:
        raise ValueError("Fitting biases takes at least one iteration")
    pairs = materialize(
        ratings.groupBy(*PAIR_KEYS).agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    mean = _global_mean(pairs)
    profiles = {key: KeyProfile(pairs, key) for key in PAIR_KEYS}

    def refit(key: str, rows: DataFrame, other_bias: Column) -> DataFrame:
        residual = F.sum(col("total") - col("n") * (lit(mean) + other_bias))
        return rows.groupBy(col(key).alias("id")).agg(
            F.sum("n").alias("n_ratings"),
            (residual / (F.sum("n") + damping)).alias("bias"),
        )

    def with_bias(rows: DataFrame, key: str, biases: DataFrame) -> DataFrame:
        table = biases.select("id", "bias").toDF(key, "bias")
        profile = profiles[key]
        return lookup_join(rows, table, key, "inner", profile.table_bytes(1), profile)

    items = refit("item_id", pairs, lit(0.0))
    with _cached_by_user(pairs, profiles) as cached:
        for _ in range(iterations - 1):
            users = refit("user_id", with_bias(cached, "item_id", items), col("bias"))
            items = materialize(
                refit("item_id", with_bias(cached, "user_id", users), col("bias"))
            )
    users = refit("user_id", with_bias(pairs, "item_id", items), col("bias"))
    return BiasModel(users, items, mean)


@contextmanager
def _cached_by_user(
    pairs: DataFrame, profiles: Mapping[str, KeyProfile]
) -> Iterator[DataFrame]:
    """Yield the pairs, partitioned by user and cached when that avoids a shuffle.

    Caching applies if items can be broadcast, users cannot, and no user is a hot key. User biases
    are then aggregated and joined back within each partition.
    """
    limits = Limits.of(pairs.sparkSession)
    user_profile = profiles["user_id"]
    can_broadcast_users, can_broadcast_items = (
        limits.can_broadcast(profiles[key].table_bytes(1)) for key in PAIR_KEYS
    )
    if can_broadcast_users or not can_broadcast_items or user_profile.hot is not None:
        yield pairs
        return
    n_tasks = max(
        limits.tasks_for(user_profile.n_rows),
        math.ceil(user_profile.n_rows / limits.task_rows),
    )
    cached = pairs.repartition(n_tasks, "user_id").sortWithinPartitions("user_id")
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached.persist().count()
        yield cached
    finally:
        cached.unpersist()


def _global_mean(totals: DataFrame) -> float | None:
    return totals.agg(F.sum("total") / F.sum("n")).first()[0]
