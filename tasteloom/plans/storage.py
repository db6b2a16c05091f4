"""Storage usage under a base path, measured as row counts of its Parquet files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from tasteloom.models.store import checkpoint_path, model_path
from tasteloom.sources.commits import Folder


class StorageUsage(NamedTuple):
    vectors: int
    ratings: int


def get_storage_usage(spark: SparkSession, base_path: str) -> StorageUsage:
    """Count vectors in ``<base>/model`` and ratings in ``<base>/checkpoint``, even if unused."""

    def count_rows(path: str, schema: str, condition: str) -> int:
        if not Folder(spark, path).exists(""):
            return 0
        reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        return reader.parquet(path, recursiveFileLookup=True).filter(condition).count()

    is_valid_rating = "rating IS NOT NULL AND reason IS NULL"
    return StorageUsage(
        count_rows(
            model_path(base_path), "features array<double>", "features IS NOT NULL"
        ),
        count_rows(
            checkpoint_path(base_path), "rating double, reason string", is_valid_rating
        ),
    )
