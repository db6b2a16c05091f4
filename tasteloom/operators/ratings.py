"""Cleaning rules for ratings: rows of ``user_id``, ``item_id`` and ``rating``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tasteloom.functions.parsing import is_finite

PAIR_KEYS = ["user_id", "item_id"]

# Sort order for the events of a user-item pair. A null timestamp sorts as the oldest.
EVENT_ORDER = ("rated_at", "event_id")

# Minimum rating on the five-star scale that counts as a like.
MIN_LIKED_RATING = 4.0


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull() & col("item_id").isNotNull())


def filter_valid_rows(df: DataFrame, value_col: str = "rating") -> DataFrame:
    """Keep rows with both ids and a finite ``value_col``, including duplicates and out-of-range values."""
    return drop_null_ids(df).filter(is_finite(value_col))


def get_latest_per_pair(
    df: DataFrame, order_by: Sequence[str], value_col: str = "rating"
) -> DataFrame:
    """Return the latest ``value_col`` for each user-item pair, with that row's ``order_by`` columns.

    Uses an aggregate rather than a window, so hot pairs are reduced before the shuffle.
    """
    latest = F.max(struct(*order_by, value_col)).alias("last")
    return df.groupBy(*PAIR_KEYS).agg(latest).select(*PAIR_KEYS, "last.*")


def get_current_ratings(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each user-item pair."""
    return get_latest_per_pair(filter_valid_rows(events), EVENT_ORDER)
