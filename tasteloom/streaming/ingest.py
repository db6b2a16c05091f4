"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tasteloom.models.store import checkpoint_path
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.session import create_small_df
from tasteloom.sources import feeds
from tasteloom.sources.parsers import Parser
from tasteloom.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Appends well-formed lines to ``<base>/ratings`` and malformed lines to ``<base>/quarantine``.

    Both use Spark's built-in exactly-once file sink, so any Spark job can read them as Parquet.
    """

    def __init__(self, spark: SparkSession, base_path: str, parser: Parser):
        super().__init__(spark, base_path)
        self._parser = parser

    def start(self, lines: DataFrame, **trigger) -> list[StreamingQuery]:
        queries = []
        for name, df in self._outputs(lines).items():
            checkpoint_dir = f"{checkpoint_path(self.base_path)}/{name}"
            writer = df.writeStream.format("parquet").option(
                "checkpointLocation", checkpoint_dir
            )
            writer = writer.trigger(**trigger) if trigger else writer
            queries.append(writer.start(f"{self.base_path}/{name}"))
        return queries

    def result(self) -> DataFrame:
        """Return statistics on accepted and rejected lines for each ``source_file``."""
        ratings, quarantine = (
            self.spark.read.schema(df.schema).parquet(f"{self.base_path}/{name}")
            for name, df in self._outputs(
                create_small_df(self.spark, [], feeds.LINES_SCHEMA)
            ).items()
        )
        return (
            ratings.unionByName(quarantine, allowMissingColumns=True)
            .groupBy("source_file")
            .agg(
                count("rating").alias("n_accepted"),
                count("reason").alias("n_rejected"),
                count_distinct("user_id").alias("n_users"),
                count_distinct("item_id").alias("n_items"),
                zeroifnull(F.sum("rating")).alias("rating_sum"),
            )
        )

    def _outputs(self, lines: DataFrame) -> dict[str, DataFrame]:
        parsed = self._parser(lines)
        is_valid = col("reason").isNull()
        lineage_cols = ["line_id", "source_file"]
        return {
            "ratings": parsed.filter(is_valid).select(
                *lineage_cols, *PAIR_KEYS, "rating"
            ),
            "quarantine": parsed.filter(~is_valid).select(
                *lineage_cols, "raw_line", "reason"
            ),
        }
