"""Train, validation and test splits for ratings.

Random splits hash the user-item pair. Unlike ``randomSplit``, this needs no sort, is independent
of the input's storage layout, and prevents duplicate pairs from leaking across splits.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import IntegralType

from tasteloom.functions.draws import uniform_draw
from tasteloom.functions.times import utc_midnight
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import lookup_join

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1


class Split(NamedTuple):
    train: DataFrame
    test: DataFrame


class TuningSplit(NamedTuple):
    fit: DataFrame
    validation: DataFrame
    test: DataFrame


def random_split(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Split:
    """Hold out a fraction of the user-item pairs for testing."""
    return _holdout_split(ratings, test_share, seed, "test")


def validation_split(
    ratings: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> Split:
    """Hold out a fraction of the pairs for validation, independently of ``random_split``."""
    return _holdout_split(ratings, fraction, seed, "validation")


def tuning_split(ratings: DataFrame, seed: int = DEFAULT_SEED) -> TuningSplit:
    """Split the user-item pairs into 72% training, 8% validation and 20% test."""
    train, test = random_split(ratings, seed=seed)
    return TuningSplit(*validation_split(train, seed=seed), test)


def with_tuning_split_label(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add each pair's ``tuning_split`` label as ``side``, avoiding a separate scan per split."""
    is_test = _hash_to_unit_interval(ratings, seed, "test") < TEST_FRACTION
    is_validation = (
        _hash_to_unit_interval(ratings, seed, "validation") < VALIDATION_FRACTION
    )
    split_label = (
        when(is_test, "test").when(is_validation, "validation").otherwise("fit")
    )
    return ratings.withColumn("side", split_label)


def with_fold(ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add each pair's 0-based cross-validation ``fold``."""
    return ratings.withColumn(
        "fold", (_hash_to_unit_interval(ratings, seed, "fold") * n_folds).cast("int")
    )


def split_by_time(events: DataFrame, cutoff: date) -> Split:
    """Train on ratings before ``cutoff`` (UTC) and test on the rest, dropping null timestamps."""
    is_before_cutoff = col("rated_at") < utc_midnight(cutoff)
    return Split(events.filter(is_before_cutoff), events.filter(~is_before_cutoff))


def leave_last_out(ratings: DataFrame, order: str = "line_id") -> Split:
    """Hold out the last row, by the unique column ``order``, for each user with multiple rows."""
    last_rows = (
        ratings.groupBy("user_id")
        .agg(when(count("*") > 1, F.max(order)).alias("_last"))
        .dropna()
    )
    joined = lookup_join(ratings, last_rows, "user_id", "left")
    is_last = col("_last").eqNullSafe(col(order))
    return Split(
        *(
            joined.filter(condition).select(*ratings.columns)
            for condition in (~is_last, is_last)
        )
    )


def _holdout_split(
    ratings: DataFrame, fraction: float, seed: int, split_name: str
) -> Split:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The {split_name} share must lie between 0 and 1, not {fraction}"
        )
    is_holdout = _hash_to_unit_interval(ratings, seed, split_name) < fraction
    return Split(ratings.filter(~is_holdout), ratings.filter(is_holdout))


def _hash_to_unit_interval(ratings: DataFrame, seed: int, salt: str) -> Column:
    """Hash each user-item pair to [0, 1). Integer ids hash the same regardless of bit width."""
    ids = [
        (
            col(key).cast("long")
            if isinstance(ratings.schema[key].dataType, IntegralType)
            else key
        )
        for key in PAIR_KEYS
    ]
    return uniform_draw(f"{salt}:{seed}", *ids)
