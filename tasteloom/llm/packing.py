"""Pack document chunks into few training sequences using hierarchical best-fit bin packing.

Chunks are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Nearly
full bins are final. The remaining bins become the items of the next level, which merges several
partitions, until a single partition is left. Packing uses only ids and lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tasteloom.llm.columns import row_as_struct
from tasteloom.llm.kernels.best_fit import pack_partition
from tasteloom.operators.skew import ROW_OVERHEAD_BYTES, lookup_join
from tasteloom.session import materialize

_PACKED_SCHEMA = (
    "item long, lot long, partition long, bin long, offset long, residual long"
)


@dataclass(frozen=True)
class Packer:
    """Packs document chunks into sequences of at most ``capacity`` tokens.

    Each partition has about ``partition_items`` items, and ``fan_in`` partitions are merged at each
    level. A bin counts as nearly full once its fill ratio reaches ``full_share``.
    """

    capacity: int = 4096
    partition_items: int = 100_000
    fan_in: int = 16
    full_share: float = 0.99

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.partition_items:
            raise ValueError(
                "Need a positive capacity and 2 <= fan_in <= partition_items"
            )

    def pack(
        self, chunks: DataFrame, keys: Sequence[str] = ("doc_id", "piece")
    ) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

        Chunks within a sequence are contiguous from offset 0. A hash of ``keys`` partitions the
        rows and breaks ties, so which rows share a sequence does not depend on the cluster.
        Duplicate rows are each assigned a position. A row whose length is null, negative or over
        capacity gets nulls. Existing columns with the output names are overwritten; other columns
        are preserved.
        """
        indexed_df = materialize(
            chunks.select(
                monotonically_increasing_id().alias("item"),
                xxhash64(*keys).alias("lot"),
                col("length").cast("long").alias("length"),
                row_as_struct(chunks, without=["sequence_id", "offset"]).alias("row"),
            )
        )
        items = indexed_df.drop("row").filter(col("length").between(0, self.capacity))
        n_items = items.count()
        assignments = self._places(
            items, max(1, math.ceil(n_items / self.partition_items))
        )
        size_bytes = n_items * (ROW_OVERHEAD_BYTES + 8 * len(assignments.columns))
        packed_df = lookup_join(
            indexed_df.select("item", "row"), assignments, "item", "left", size_bytes
        )
        return packed_df.select("row.*", col("bin").alias("sequence_id"), "offset")

    def _places(self, items: DataFrame, n_partitions: int) -> DataFrame:
        """Return each item's final ``bin`` and ``offset``. A bin's id is that of its first item."""
        capacity = self.capacity
        full_threshold = self.full_share * self.capacity
        # Cap the bins passed to the next level so that merged partitions do not grow in size.
        max_residuals = self.partition_items // self.fan_in

        def pack_bins(partition: pa.Table) -> pa.Table:
            return pack_partition(partition, capacity, full_threshold, max_residuals)

        levels = []
        items = items.withColumn("partition", pmod("lot", lit(n_partitions)))
        while True:
            packed_df = materialize(
                items.groupBy("partition").applyInArrow(pack_bins, _PACKED_SCHEMA)
            )
            levels.append(packed_df.select("item", "bin", "offset"))
            if n_partitions == 1:
                break
            n_partitions = math.ceil(n_partitions / self.fan_in)
            items = packed_df.filter(col("residual").isNotNull()).select(
                "item",
                "lot",
                col("residual").alias("length"),
                pmod("partition", lit(n_partitions)).alias("partition"),
            )

        assignments = levels.pop()
        for level in reversed(levels):
            assignments = level.join(
                assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
            ).select(
                "item",
                coalesce("outer_bin", "bin").alias("bin"),
                (col("offset") + coalesce("shift", lit(0))).alias("offset"),
            )
        return assignments


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``lengths`` and ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
