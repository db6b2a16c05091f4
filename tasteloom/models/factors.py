"""Matrix factorization model that predicts ratings as the dot product of user and item vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from tasteloom.functions.vectors import dot
from tasteloom.limits import Limits
from tasteloom.models.base import Model
from tasteloom.operators.row_blocks import BLOCK_COLUMN, RowBlocks
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import VectorTable


@dataclass(frozen=True)
class FactorModel(Model):
    """Holds a latent factor vector for each user and item. Ids may be integers or strings."""

    kind = "factors"

    users: VectorTable
    items: VectorTable

    @classmethod
    def from_tables(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model from user and item DataFrames with ``id`` and ``features`` columns."""
        return cls(*VectorTable.measure(users, items))

    @property
    def rank(self) -> int:
        return max(self.users.rank, self.items.rank)

    def with_vectors(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_vector`` and ``item_vector``. An inner join drops rows that lack either."""
        sides = {"user": self.users, "item": self.items}
        joined = rows
        user_profile = (
            None if self.users.is_small else KeyProfile.shared(rows, "user_id")
        )
        if user_profile and not self.items.is_small and user_profile.hot is None:
            # Join by block: consecutive shuffle joins would shuffle the first vector with every row.
            blocks = RowBlocks(
                rows, user_profile, Limits.of(rows.sparkSession).task_rows
            )
            joined = blocks.rows
            for side, vectors in sides.items():
                key = f"{side}_id"
                table = vectors.rows.toDF(key, f"{side}_vector")
                joined = blocks.join(joined, table, key, how, vectors.max_rows)
            return joined.drop(BLOCK_COLUMN)
        # Run shuffle joins before broadcast joins, while the rows are still narrow.
        for side in sorted(sides, key=lambda side: sides[side].is_small):
            key = f"{side}_id"
            profile = None if sides[side].is_small else KeyProfile.shared(rows, key)
            joined = sides[side].join_to(joined, key, f"{side}_vector", how, profile)
        return joined

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        return self._scored(rows, name, "left")

    def predict_known(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Like ``predict``, but drop rows whose user or item is not in the model."""
        return self._scored(rows, name, "inner")

    def vectors(self) -> DataFrame:
        """Return user and item vectors in one DataFrame of ``side``, ``id`` and ``features``."""
        return union_sides(self.users.rows, self.items.rows)

    def tables(self) -> dict[str, DataFrame]:
        return {"users": self.users.rows, "items": self.items.rows}

    def values(self) -> dict[str, Any]:
        return {"rank": self.rank}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], values: Mapping[str, Any]
    ) -> FactorModel:
        return cls(
            *VectorTable.measure(tables["users"], tables["items"], rank=values["rank"])
        )

    def _scored(self, rows: DataFrame, name: str, how: str) -> DataFrame:
        score = dot("user_vector", "item_vector", self.rank)
        return self.with_vectors(rows, how).select(*rows.columns, score.alias(name))


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union the user and item DataFrames, labeling each row with a leading ``side`` column."""
    return users.select(lit("user").alias("side"), "*").unionByName(
        items.select(lit("item").alias("side"), "*")
    )


def explode_features(rows: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per element, with ``dim`` and ``factor`` columns."""
    exploded = posexplode("features").alias("dim", "factor")
    return rows.select(
        *(exploded if name == "features" else name for name in rows.columns)
    )
