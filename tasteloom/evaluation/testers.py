"""Alternatives to the default tester."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tasteloom.models.base import Model
from tasteloom.models.baselines import ItemMeans


@dataclass(frozen=True)
class ServingTester:
    """Tests predictions as served: clipped to the rating scale, with a mean rating as fallback.

    Adds ``prediction`` and its ``source``: model, item_mean or global_mean.
    """

    fallback: ItemMeans
    lowest: float = 1.0
    highest: float = 5.0

    def __call__(self, model: Model, ratings: DataFrame) -> DataFrame:
        clipped = least(greatest("model", lit(self.lowest)), lit(self.highest))
        predictions = model.predict(
            self.fallback.with_means(ratings), "model"
        ).withColumn("model", when(col("model").isNotNull(), clipped))
        source_cols = ("model", "item_mean", "global_mean")
        source = coalesce(*(when(col(name).isNotNull(), name) for name in source_cols))
        return predictions.select(
            *ratings.columns,
            coalesce(*source_cols).alias("prediction"),
            source.alias("source"),
        )
