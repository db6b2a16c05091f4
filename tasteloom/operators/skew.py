"""Hot key detection and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tasteloom.limits import Limits
from tasteloom.session import materialize

# The hot key table has at most one row per task_rows input rows. It is broadcast up to this size.
# Larger tables use a shuffle join and rely on Spark to split the skewed partitions.
_HOT_KEY_BROADCAST_BYTES = 2**26

# Per-row overhead in a broadcast table, excluding field data.
ROW_OVERHEAD_BYTES = 32


class KeyProfile:
    """The distribution of a table's rows by key. Counts are computed lazily and cached."""

    _shared: ClassVar[WeakKeyDictionary[DataFrame, dict]] = WeakKeyDictionary()

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = list(keys)
        self._counted = rows.groupBy(*keys).agg(count("*").alias("_n"))
        self._task_rows = Limits.of(rows.sparkSession).task_rows

    @classmethod
    def shared(cls, rows: DataFrame, *keys: str) -> KeyProfile:
        """Return a cached profile, reused across calls with the same DataFrame instance."""
        profiles = cls._shared.setdefault(rows, {})
        cache_key = (*keys, Limits.of(rows.sparkSession).task_rows)
        return profiles.get(cache_key) or profiles.setdefault(
            cache_key, cls(rows, *keys)
        )

    @property
    def n_rows(self) -> int:
        return self._totals.n_rows

    @property
    def n_keys(self) -> int:
        return self._totals.n_keys

    @property
    def key_bytes(self) -> int:
        """The estimated size of the largest key, in bytes."""
        return self._totals.key_bytes

    @cached_property
    def hot(self) -> DataFrame | None:
        """Keys above the per-task row limit with their ``shards`` count, or None if none exist."""
        if not self._totals.n_hot:
            return None
        shards = ceil(col("_n") / self._task_rows).cast("int").alias("shards")
        return materialize(
            self._counted.select(*self.keys, shards).filter(col("shards") > 1)
        )

    @cached_property
    def _totals(self) -> Row:
        key_bytes = estimate_value_bytes(
            struct(*self.keys), self._counted.drop("_n").schema
        )
        totals = self._counted.agg(
            zeroifnull(F.sum("_n")).alias("n_rows"),
            count("*").alias("n_keys"),
            count_if(col("_n") > self._task_rows).alias("n_hot"),
            zeroifnull(F.max(key_bytes)).alias("key_bytes"),
        )
        return totals.first()

    def table_bytes(self, n_values: int) -> int:
        """Return the maximum size of a table with one row of ``n_values`` numbers per key."""
        return self.n_keys * (ROW_OVERHEAD_BYTES + self.key_bytes + 8 * n_values)

    def salted(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column: the row's 1-based shard for hot keys, and 0 otherwise."""
        if self.hot is None:
            return rows.withColumn(salt_col, lit(0))
        salt = coalesce(assign_shard(rows.columns, col("shards")) + 1, lit(0))
        return self.with_shards(rows).withColumn(salt_col, salt).drop("shards")

    def replicated(self, lookup_table: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        if self.hot is None:
            return lookup_table.withColumn(salt_col, lit(0))
        salts = coalesce(sequence(lit(1), "shards"), array(lit(0)))
        return (
            self.with_shards(lookup_table)
            .withColumn(salt_col, explode(salts))
            .drop("shards")
        )

    def join(
        self, rows: DataFrame, lookup_table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a shuffle join, salting hot keys to distribute their rows across shards."""
        if self.hot is None:
            return rows.join(lookup_table, self.keys, how)
        rows = self.salted(rows, "_salt")
        lookup_table = self.replicated(lookup_table, "_salt")
        return rows.join(lookup_table, [*self.keys, "_salt"], how).drop("_salt")

    def with_shards(self, rows: DataFrame) -> DataFrame:
        """Add a ``shards`` column: the shard count for hot keys, and null otherwise."""
        if self.hot is None:
            return rows.withColumn("shards", lit(None).cast("int"))
        # Use null-safe equality: outer joins preserve null keys, so null can be a hot key too.
        aliases = {key: f"_hot_{key}" for key in self.keys}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        hot_keys = self.hot.withColumnsRenamed(aliases)
        if (
            self._totals.n_hot * (ROW_OVERHEAD_BYTES + self.key_bytes)
            <= _HOT_KEY_BROADCAST_BYTES
        ):
            hot_keys = broadcast(hot_keys)
        return rows.join(hot_keys, join_conditions, "left").drop(*aliases.values())


def assign_shard(columns: Sequence[str], n_shards: Column) -> Column:
    """Return a 0-based shard index for each row.

    Adding the input partition id to the hash spreads duplicates from different partitions across
    shards. The result is independent of row order, so a retried task assigns the same shards.
    """
    row_hash = shiftright(xxhash64(*columns), 1)
    return pmod(row_hash + spark_partition_id(), n_shards).cast("int")


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_table`` with at most one row per key.

    The lookup table is broadcast if it is small enough; otherwise hot keys are salted.
    ``table_bytes`` is an upper bound on its size and is measured if omitted. Pass a ``profile`` of
    the same keys from a cheaper table to avoid recomputing ``rows`` for hot key detection.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if table_bytes is None:
        lookup_table = materialize(lookup_table)
        table_bytes = estimate_table_bytes(lookup_table)
    if Limits.of(rows.sparkSession).can_broadcast(table_bytes):
        return rows.join(broadcast(lookup_table), keys, how)
    return (profile or KeyProfile(rows, *keys)).join(rows, lookup_table, how)


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate a table's broadcast size in bytes."""
    row_bytes = ROW_OVERHEAD_BYTES + estimate_value_bytes(
        struct(*table.columns), table.schema
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return sum(
            (estimate_value_bytes(value[f.name], f.dataType) for f in data_type.fields),
            lit(8),
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda total, element: total
            + estimate_value_bytes(element, data_type.elementType),
        )
        return coalesce(element_bytes, lit(0)) + 24
    if isinstance(data_type, StringType):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(8)
