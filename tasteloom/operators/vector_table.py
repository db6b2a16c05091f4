"""Vector tables with size estimates that determine whether they can be broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tasteloom.functions.vectors import unit_vector
from tasteloom.kernels.arrays import VectorBlock, as_lists, as_matrix
from tasteloom.kernels.shared import PortableBroadcast
from tasteloom.limits import Limits
from tasteloom.operators.skew import (
    ROW_OVERHEAD_BYTES,
    KeyProfile,
    lookup_join,
    estimate_value_bytes,
)
from tasteloom.session import materialize


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's type as a DDL string. Ids may be integers or strings."""
    return rows.schema[column].dataType.simpleString()


@dataclass(frozen=True)
class VectorTable:
    """A table with a unique ``id`` and a ``features`` vector of length ``rank`` in each row.

    ``max_rows`` and ``id_bytes`` are upper bounds, so a filtered table need not be measured again.
    """

    rows: DataFrame
    rank: int
    max_rows: int
    id_bytes: int = 8

    @classmethod
    def measure(cls, *tables: DataFrame, rank: int | None = None) -> list[VectorTable]:
        """Measure table sizes and check that all vectors share one dimension, ``rank`` if given."""
        tables = [
            table.select("id", col("features").cast("array<double>"))
            for table in tables
        ]
        shapes = [
            table.select(
                lit(index).alias("table"),
                size("features").alias("rank"),
                estimate_value_bytes(col("id"), table.schema["id"].dataType).alias(
                    "id_bytes"
                ),
            )
            for index, table in enumerate(tables)
        ]
        stats = (
            reduce(DataFrame.union, shapes)
            .groupBy("table")
            .agg(count("*"), F.max("id_bytes"), F.min("rank"), F.max("rank"))
            .collect()
        )
        lengths = sorted({length for row in stats for length in row[3:]})
        if len(lengths) > 1:
            raise ValueError(f"The vectors of one model differ in length: {lengths}")
        if lengths and rank not in (None, lengths[0]):
            raise ValueError(
                f"The recorded rank is {rank}, but vectors have length {lengths[0]}"
            )
        sizes = {row.table: row[1:3] for row in stats}
        return [
            cls(table, max(lengths, default=rank or 0), *sizes.get(index, (0, 0)))
            for index, table in enumerate(tables)
        ]

    @property
    def id_type(self) -> str:
        return get_column_type(self.rows, "id")

    @property
    def n_bytes(self) -> int:
        return self.max_rows * (ROW_OVERHEAD_BYTES + self.id_bytes + 8 * self.rank)

    @property
    def is_small(self) -> bool:
        return Limits.of(self.rows.sparkSession).can_broadcast(self.n_bytes)

    @cached_property
    def block(self) -> VectorBlock:
        """The table collected as a matrix for broadcasting. Raises if the table is too large."""
        if not self.is_small:
            raise ValueError(
                f"{self.n_bytes} bytes of vectors are too many to broadcast"
            )
        return VectorBlock(self.rows.toArrow())

    @cached_property
    def shared_block(self) -> PortableBroadcast[VectorBlock]:
        return PortableBroadcast(self.rows.sparkSession, self.block)

    def with_rows(self, rows: DataFrame) -> VectorTable:
        """Return a copy with new ``rows``, which must have the same rank and no new ids."""
        return replace(self, rows=rows.select("id", "features"))

    def materialized(self) -> VectorTable:
        return self.with_rows(materialize(self.rows))

    def directions(self) -> VectorTable:
        """Normalize vectors to unit length, dropping zero vectors."""
        nonzero = self.rows.filter(exists("features", lambda value: value != 0))
        return self.with_rows(nonzero.withColumn("features", unit_vector("features")))

    def updated_with(self, updates: VectorTable) -> VectorTable:
        """Return a copy of this table with ``updates`` upserted by id."""
        existing = self.rows.withColumnRenamed("features", "old")
        merged = updates.rows.join(existing, "id", "full")
        return VectorTable(
            merged.select("id", coalesce("features", "old").alias("features")),
            max(self.rank, updates.rank),
            self.max_rows + updates.max_rows,
            max(self.id_bytes, updates.id_bytes),
        )

    def join_to(
        self,
        rows: DataFrame,
        key: str,
        output_col: str,
        how: str = "inner",
        profile: KeyProfile | None = None,
    ) -> DataFrame:
        """Join the vectors to ``rows`` on ``key``, adding them as ``output_col``."""
        return lookup_join(
            rows, self.rows.toDF(key, output_col), key, how, self.n_bytes, profile
        )

    def flag(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col`` indicating whether each row's ``key`` has a vector. Reads only ids."""
        ids = self.rows.select(col("id").alias(key), lit(True).alias(output_col))
        n_bytes = replace(self, rank=1).n_bytes
        return lookup_join(rows, ids, key, "left", n_bytes).fillna(False, [output_col])


def map_vectors(
    rows: DataFrame,
    input_col: str,
    output_col: str,
    transform: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``output_col`` by applying ``transform`` to each batch of ``input_col`` as a matrix."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                output_col, as_lists(transform(as_matrix(batch[input_col])))
            )

    return rows.mapInArrow(
        transform_batches, f"{rows.schema.toDDL()}, {output_col} array<double>"
    )


def sum_vectors(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Sum vectors element-wise per key, using map-side partial aggregation."""
    sorted_sums = sort_array(collect_list(struct("pos", "total")))
    return (
        rows.select(key, posexplode(column))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy(key)
        .agg(sorted_sums["total"].alias(column))
    )


def compute_gram_matrix(rows: DataFrame, column: str, dim: int) -> np.ndarray:
    """Compute X'X for the tall matrix X whose rows are the vectors in ``column``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            block = as_matrix(batch[column])
            total += block.T @ block
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = rows.select(column).mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    entries = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return gram.reshape(dim, dim)
