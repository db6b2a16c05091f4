"""Count concordant pairs per key in O(n log n), including for heavily skewed keys."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tasteloom.kernels.arrays import GroupBlock
from tasteloom.kernels.ordered_pairs import count_ascending_pairs
from tasteloom.limits import Limits
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.ordering import with_position
from tasteloom.operators.skew import KeyProfile
from tasteloom.operators.vector_table import get_column_type


def count_concordant_pairs(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Return ``n_concordant`` per key: the number of row pairs strictly increasing in both x and y."""
    points = df.select(key, x, y).toDF("key", "x", "y")
    profile = KeyProfile(points, "key")
    limits = Limits.of(df.sparkSession)
    with_shards = profile.with_shards(points)
    is_hot = col("shards").isNotNull()

    subproblems = _build_subproblem(
        with_shards.filter(~is_hot), lit(0), "x", "y", lit(1)
    )
    if profile.hot is not None:
        subproblems = subproblems.union(
            _split_hot_keys(with_shards.filter(is_hot).drop("shards"), limits.task_rows)
        )

    def count_pairs(groups: GroupBlock) -> pa.RecordBatch:
        counts = count_ascending_pairs(
            groups.owners, groups["x"], groups["y"], groups["weight"]
        )
        return pa.record_batch({"key": groups.heads("key"), "n": counts})

    groups = GroupedRows(
        subproblems, ["key", "problem"], limits.tasks_for(profile.n_rows)
    )
    partial_counts = groups.apply(
        count_pairs, f"key {get_column_type(df, key)}, n bigint"
    )
    return partial_counts.groupBy(col("key").alias(key)).agg(
        F.sum("n").alias("n_concordant")
    )


def _split_hot_keys(points: DataFrame, rows_per_stripe: int) -> DataFrame:
    """Split hot keys into bounded subproblems whose counts sum to each key's total.

    Points are ranked along each axis, breaking ties so that no tied pair becomes concordant,
    and the ranks are bucketed into stripes. A pair then shares an x stripe, only a y stripe,
    or neither. The last case needs only the number of points in each grid cell.
    """
    x_ranked = with_position(points, ["key", "x", desc("y")], "x_place")
    ranked = with_position(
        x_ranked, ["key", "y", desc("x_place")], "y_place"
    ).withColumns(
        {f"{axis}_stripe": expr(f"{axis}_place div {rows_per_stripe}") for axis in "xy"}
    )
    cell_counts = ranked.groupBy("key", "x_stripe", "y_stripe").count()
    return (
        _build_subproblem(ranked, 1 + col("x_stripe"), "x_place", "y_place", lit(1))
        .union(
            _build_subproblem(
                ranked, -1 - col("y_stripe"), "x_stripe", "y_place", lit(1)
            )
        )
        .union(
            _build_subproblem(cell_counts, lit(0), "x_stripe", "y_stripe", col("count"))
        )
    )


def _build_subproblem(
    points: DataFrame, problem_id: Column, x: str, y: str, weight: Column
) -> DataFrame:
    """Select weighted points whose pairs will be counted within each key and ``problem_id``."""
    return points.select(
        "key",
        problem_id.cast("long").alias("problem"),
        col(x).cast("double").alias("x"),
        col(y).cast("double").alias("y"),
        weight.cast("long").alias("weight"),
    )
