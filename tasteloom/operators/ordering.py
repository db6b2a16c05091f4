"""Row indices, running sums and top-k per group without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tasteloom.session import materialize, create_small_df

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit map-side, so a hot group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_position(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index, ordered by ``order_by``."""
    partitioned = _with_partition_offsets(
        range_partition_and_sort(df, order_by), lit(1)
    )
    return partitioned.select(
        *df.columns, (col("_offset") + col("_place")).alias(output_col)
    )


def with_running_sum(
    df: DataFrame, order_by: SortOrder, count_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running sum of the integer column ``count_col``, ordered by ``order_by``."""
    partitioned = _with_partition_offsets(
        range_partition_and_sort(df, order_by), col(count_col)
    )
    window = Window.partitionBy("_range").orderBy("_place")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partitioned.select(
        *df.columns, (col("_offset") + F.sum(count_col).over(frame)).alias(output_col)
    )


def range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_range`` and local row index ``_place``.

    Ties are broken by input partition id, so even a long run of equal rows can be split.
    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_place"),
        )
    )


def _with_partition_offsets(partitioned: DataFrame, count_expr: Column) -> DataFrame:
    """Add the sum of ``count_expr`` over all preceding partitions. Collects one total per partition."""
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(count_expr)).collect())
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    offsets = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, prefix_sums)
    ]
    offsets_df = create_small_df(
        partitioned.sparkSession, offsets, "_range int, _offset bigint"
    )
    return partitioned.join(broadcast(offsets_df), "_range")
