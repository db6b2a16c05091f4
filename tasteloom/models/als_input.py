"""Prepare ratings for Spark's ALS.

Spark's ALS requires 32-bit ids and partitions them modulo the block count, so ids are encoded to
distribute evenly across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned
from pyspark.sql.types import IntegralType, LongType

from tasteloom.limits import Limits
from tasteloom.operators.dictionary import MAX_CODE, build_dictionary
from tasteloom.operators.rating_blocks import (
    RatingBlockCache,
    RatingBlocks,
    can_pack,
    exchange_blocks,
)
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.replicated_blocks import ReplicatedBlocks, replicated_blocks
from tasteloom.operators.skew import KeyProfile, lookup_join
from tasteloom.operators.vector_table import VectorTable, get_column_type
from tasteloom.session import map_concurrently, materialize

# Returns the initial ``features`` for each encoded user ``id`` in a DataFrame.
FactorInitializer = Callable[[DataFrame], DataFrame]


class IdCodec(Protocol):
    def encode(self, ratings: DataFrame) -> DataFrame:
        """Replace the user or item ids with their encoded values."""

    def decode(self, factors: DataFrame) -> DataFrame:
        """Map fitted ``features`` from encoded ids back to one row per original ``id``."""


@dataclass(frozen=True)
class BitPermutationCodec:
    """Encodes ids that fit in 32 bits with reversible bit mixing, which needs no lookup table."""

    key: str
    id_type: str

    def encode(self, ratings: DataFrame) -> DataFrame:
        return ratings.withColumn(
            self.key, _mix_low(_mix_high(col(self.key).cast("int")))
        )

    def decode(self, factors: DataFrame) -> DataFrame:
        return factors.withColumn(
            "id", _mix_high(_mix_low(col("id"))).cast(self.id_type)
        )


def _mix_high(value: Column) -> Column:
    """XOR the high 16 bits with a hash of the low 16 bits. This is its own inverse."""
    return value.bitwiseXOR(shiftleft(F.hash(value.bitwiseAND(0xFFFF)), 16))


def _mix_low(value: Column) -> Column:
    return value.bitwiseXOR(F.hash(shiftrightunsigned(value, 16)).bitwiseAND(0xFFFF))


class LookupTableCodec:
    """Dictionary-encodes string ids and ids wider than 32 bits."""

    def __init__(self, ratings: DataFrame, profile: KeyProfile):
        self._profile = profile
        [self._key] = profile.keys
        self._codes = materialize(
            build_dictionary(ratings, self._key).toDF(self._key, "code")
        )

    def encode(self, ratings: DataFrame) -> DataFrame:
        n_bytes = self._profile.table_bytes(1)
        joined = lookup_join(
            ratings, self._codes, self._key, "inner", n_bytes, self._profile
        )
        return joined.withColumn(self._key, col("code")).select(*ratings.columns)

    def decode(self, factors: DataFrame) -> DataFrame:
        joined = factors.withColumnRenamed("id", "code").join(self._codes, "code")
        return joined.select(col(self._key).alias("id"), "features")


@dataclass(frozen=True)
class EncodedSide:
    """The key profile and id codec for the user or item side of a ratings dataset."""

    profile: KeyProfile
    codec: IdCodec

    @classmethod
    def of(cls, ratings: DataFrame, key: str) -> EncodedSide:
        profile = KeyProfile(ratings, key)
        if _fits_32_bits(ratings, key):
            return cls(profile, BitPermutationCodec(key, get_column_type(ratings, key)))
        return cls(profile, LookupTableCodec(ratings, profile))

    def vectors(self, factors: DataFrame, rank: int) -> VectorTable:
        decoded = self.codec.decode(factors).select(
            "id", col("features").cast("array<double>")
        )
        return VectorTable(decoded, rank, self.profile.n_keys, self.profile.key_bytes)


@dataclass(frozen=True)
class AlsInput:
    """A ratings dataset and its encoded form, reusable across fits."""

    ratings: DataFrame
    coded: DataFrame
    users: EncodedSide
    items: EncodedSide
    kept: RatingBlockCache | None = None

    @classmethod
    def of(cls, ratings: DataFrame, reused: bool = False) -> AlsInput:
        ratings = ratings.select(*PAIR_KEYS, "rating")
        users, items = map_concurrently(
            ratings.sparkSession, lambda key: EncodedSide.of(ratings, key), PAIR_KEYS
        )
        encoded = items.codec.encode(users.codec.encode(ratings))
        return cls(ratings, materialize(encoded) if reused else encoded, users, items)

    @property
    def n_ratings(self) -> int:
        return self.users.profile.n_rows

    @property
    def n_ids(self) -> int:
        return self.users.profile.n_keys + self.items.profile.n_keys

    @property
    def larger_side(self) -> int:
        return max(self.users.profile.n_keys, self.items.profile.n_keys)

    @property
    def has_hot_ids(self) -> bool:
        return self.users.profile.hot is not None or self.items.profile.hot is not None

    @property
    def fits_packs(self) -> bool:
        return can_pack(self.users.profile) and can_pack(self.items.profile)

    @contextmanager
    def packed_once(self) -> Iterator[AlsInput]:
        """Yield this input with a shared block cache, so repeated fits avoid repacking."""
        with self._keeping() as cache:
            yield replace(self, kept=cache)

    @contextmanager
    def by_user(self, n_blocks: int) -> Iterator[RatingBlocks]:
        """Yield encoded ratings partitioned by user only, for fits that shuffle no user vectors."""

        def build_blocks() -> list[RatingBlocks]:
            return [
                RatingBlocks(
                    self.coded, "user_id", self.n_ratings, n_blocks, routed=False
                )
            ]

        with self._keeping() as cache:
            yield cache.get(("user_id", n_blocks), build_blocks)[0]

    @contextmanager
    def in_blocks(
        self, vector_bytes: int, replicated: bool = False
    ) -> Iterator[tuple[RatingBlocks, RatingBlocks]]:
        """Yield encoded ratings in user and item blocks, sized for vectors of ``vector_bytes``."""
        spark = self.coded.sparkSession
        count_blocks = replicated_blocks if replicated else exchange_blocks
        n_blocks = count_blocks(
            self.n_ratings, self.larger_side, vector_bytes, Limits.of(spark)
        )
        n_opposite_ids = {
            "user_id": self.items.profile.n_keys,
            "item_id": self.users.profile.n_keys,
        }

        def partition_by(encoded: DataFrame, key: str) -> RatingBlocks:
            if replicated:
                return ReplicatedBlocks(
                    encoded, key, self.n_ratings, n_blocks, n_opposite_ids[key]
                )
            return RatingBlocks(encoded, key, self.n_ratings, n_blocks)

        def build_blocks() -> list[RatingBlocks]:
            # The id lookup joins may shuffle every rating twice, so both sides share the result.
            uses_lookup = any(
                isinstance(side.codec, LookupTableCodec)
                for side in (self.users, self.items)
            )
            encoded = materialize(self.coded) if uses_lookup else self.coded
            return list(
                map_concurrently(spark, partial(partition_by, encoded), PAIR_KEYS)
            )

        with self._keeping() as cache:
            yield cache.get((*PAIR_KEYS, n_blocks, replicated), build_blocks)

    def _keeping(self) -> AbstractContextManager[RatingBlockCache]:
        return (
            nullcontext(self.kept)
            if self.kept
            else RatingBlockCache(self.coded.sparkSession)
        )


def _fits_32_bits(ratings: DataFrame, key: str) -> bool:
    data_type = ratings.schema[key].dataType
    if not isinstance(data_type, LongType):
        return isinstance(data_type, IntegralType)
    return ratings.filter(~col(key).between(-MAX_CODE - 1, MAX_CODE)).isEmpty()
