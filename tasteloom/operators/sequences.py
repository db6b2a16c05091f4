"""Skew-tolerant lag and running sums per key.

Without hot keys, these use ordinary window functions. Otherwise, rows are range-partitioned evenly
and values that cross partition boundaries are joined in. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, zeroifnull

from tasteloom.operators.ordering import (
    SortOrder,
    range_partition_and_sort,
    with_position,
)
from tasteloom.operators.skew import KeyProfile


def with_previous_row(
    rows: DataFrame, key: str, order: SortOrder, output_col: str
) -> DataFrame:
    """Add the previous row with the same ``key`` as a struct, or null for a key's first row."""
    row_struct = struct(*rows.columns)
    if KeyProfile(rows, key).hot is None:
        return rows.withColumn(
            output_col, lag(row_struct).over(Window.partitionBy(key).orderBy(*order))
        )
    numbered = with_position(rows, [key, *order], "_position")
    previous_rows = numbered.select(
        key, (col("_position") + 1).alias("_position"), row_struct.alias(output_col)
    )
    return numbered.join(previous_rows, [key, "_position"], "left").select(
        *rows.columns, output_col
    )


def with_preceding_sums(
    rows: DataFrame, key: str, order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add running sums of ``values`` per ``key``, excluding the current row and starting at 0."""

    def build_preceding_sums(
        window: WindowSpec, exprs: Mapping[str, Column]
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: zeroifnull(F.sum(expr).over(frame)) for name, expr in exprs.items()
        }

    if KeyProfile(rows, key).hot is None:
        return rows.withColumns(
            build_preceding_sums(Window.partitionBy(key).orderBy(*order), values)
        )
    partitioned = range_partition_and_sort(rows, [key, *order])
    partition_keys = [key, "_range"]
    offset_exprs = {f"_{name}": F.sum(value) for name, value in values.items()}
    offset_exprs = build_preceding_sums(
        Window.partitionBy(key).orderBy("_range"), offset_exprs
    )
    offsets = partitioned.groupBy(*partition_keys).agg(
        *(expr.alias(name) for name, expr in offset_exprs.items())
    )
    local_sums = partitioned.withColumns(
        build_preceding_sums(
            Window.partitionBy(*partition_keys).orderBy("_place"), values
        )
    )
    totals = [(col(name) + col(f"_{name}")).alias(name) for name in values]
    return local_sums.join(offsets, partition_keys).select(*rows.columns, *totals)
