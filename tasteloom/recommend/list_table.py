"""The serving table for top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.sources.stored_table import StoredTable


class RecommendationTable:
    """A table of ``user_id, rec_rank, item_id, score`` with one row per recommended pair."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint"):
        schema = f"user_id {id_type}, rec_rank int, item_id {id_type}, score double"
        self._table = StoredTable(spark, path, schema, PAIR_KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, recs: DataFrame) -> DataFrame:
        """Sync the table to match ``recs`` and return the action for each user-item pair.

        Only changed rows are written, in a single commit, so the refresh is atomic and
        idempotent. ``action`` is insert, delete, move or keep.
        """
        previous = (
            self.read()
            .select(*PAIR_KEYS, "rec_rank", "score")
            .toDF(*PAIR_KEYS, "old_rank", "old_score")
        )
        is_unchanged = col("rec_rank").eqNullSafe(col("old_rank"))
        is_unchanged &= col("score").eqNullSafe(col("old_score"))
        changes = recs.join(previous, PAIR_KEYS, "full").filter(~is_unchanged)
        self._table.write(
            changes.withColumn("gone", col("rec_rank").isNull()), delete_if="gone"
        )

        action = (
            when(col("old_rank").isNull(), "insert")
            .when(col("rec_rank").isNull(), "delete")
            .when(col("rec_rank") != col("old_rank"), "move")
            .otherwise("keep")
        )
        return previous.join(self.read(), PAIR_KEYS, "full").select(
            *PAIR_KEYS,
            action.alias("action"),
            "old_rank",
            col("rec_rank").alias("new_rank"),
            col("score").alias("new_score"),
        )
