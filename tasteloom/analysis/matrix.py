"""Rating matrix profiling: summary statistics, connected components and distinct raters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    shiftright,
    stddev_pop,
    when,
)

from tasteloom.functions.times import utc_month
from tasteloom.operators.components import connected_components
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import lookup_join
from tasteloom.operators.vector_table import get_column_type
from tasteloom.session import materialize

# Sketches of 2^13 registers have a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def profile_matrices(ratings: DataFrame, by: str) -> DataFrame:
    """Compute matrix size, density, rating stats, conflicting duplicates and skew per ``by``."""
    grouping_sets = [[by], [by, "user_id"], [by, "item_id"], [by, *PAIR_KEYS]]
    stats = ratings.groupingSets(grouping_sets, by, *PAIR_KEYS).agg(
        count("*").alias("n"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
        avg("rating").alias("mean"),
        stddev_pop("rating").alias("sd"),
    )
    has_user = col("user_id").isNotNull()
    has_item = col("item_id").isNotNull()
    is_total = ~has_user & ~has_item
    is_pair = has_user & has_item
    is_user = has_user & ~has_item
    is_item = ~has_user & has_item

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    n_cells = count_if(is_user).cast("double") * count_if(is_item)
    return stats.groupBy(by).agg(
        max_if(is_total, "n").alias("n_ratings"),
        count_if(is_user).alias("n_users"),
        count_if(is_item).alias("n_items"),
        count_if(is_pair).alias("n_pairs"),
        count_if(is_pair & (col("min") < col("max"))).alias("n_conflicts"),
        (count_if(is_pair) / n_cells).alias("density"),
        *(
            max_if(is_total, name).alias(f"{name}_rating")
            for name in ("min", "max", "mean", "sd")
        ),
        max_if(is_user, "n").alias("max_per_user"),
        max_if(is_item, "n").alias("max_per_item"),
    )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Find the connected components of the user-item graph, labelled by their minimum user id.

    Factor model scores across components are meaningless. Ids must be integers below 2^62.
    """
    # Encode users as even node ids and items as odd node ids.
    edges = ratings.select(
        (col("user_id").cast("long") * 2).alias("source"),
        (col("item_id").cast("long") * 2 + 1).alias("target"),
    )
    nodes = materialize(
        connected_components(edges).select(
            when(col("node") % 2 == 0, "user").otherwise("item").alias("side"),
            shiftright("node", 1).cast(get_column_type(ratings, "user_id")).alias("id"),
            "root",
        )
    )
    is_user = col("side") == "user"
    components = nodes.groupBy("root").agg(
        F.min(when(is_user, col("id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_items"),
    )
    return lookup_join(nodes, components, "root").drop("root")


def monthly_distinct_raters(events: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct raters per item, by ``received_at`` month.

    Builds a HyperLogLog sketch per item and month and merges them, which avoids shuffling user ids.
    """
    sketches = events.groupBy(
        "item_id", utc_month("received_at").alias("month_start")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("raters"),
    )
    running_window = (
        Window.partitionBy("item_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sketches.select(
        "item_id",
        "month_start",
        "n_rows",
        hll_sketch_estimate("raters").alias("month_users"),
        hll_sketch_estimate(hll_union_agg("raters").over(running_window)).alias(
            "users_to_date"
        ),
    )
