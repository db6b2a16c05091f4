"""Item exposure and catalog coverage of top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, try_divide

from tasteloom.operators.ordering import with_running_sum
from tasteloom.session import materialize


def exposure_by_item(
    catalog: DataFrame, recs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count recommendations, rank-1 recommendations and distinct raters per catalog ``item_id``.

    ``cumulative_share`` is the running fraction of all recommendation slots, with items sorted by
    descending exposure. It shows how much of the catalog is never recommended.
    """
    rec_counts = recs.groupBy("item_id").agg(
        count("*").alias("n_listed"), count_if(col("rec_rank") == 1).alias("n_first")
    )
    rater_counts = ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    counts = materialize(
        catalog.join(rec_counts, "item_id", "left")
        .join(rater_counts, "item_id", "left")
        .fillna(0)
    )
    total = counts.agg(F.sum("n_listed")).scalar()
    cumulative = with_running_sum(
        counts, [desc("n_listed"), "item_id"], "n_listed", "so_far"
    )
    return cumulative.withColumn("cumulative_share", try_divide("so_far", total)).drop(
        "so_far"
    )
