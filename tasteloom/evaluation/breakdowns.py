"""Breakdowns of a factor model's prediction error and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    rpad,
    try_divide,
    when,
)

from tasteloom.functions.metrics import RMSE, SQUARED_ERROR
from tasteloom.functions.times import utc_month
from tasteloom.functions.vectors import dot
from tasteloom.limits import Limits
from tasteloom.models.factors import FactorModel
from tasteloom.operators.ordering import with_position
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import KeyProfile, lookup_join
from tasteloom.session import materialize

# Accuracy for percentile_approx: rank error is at most 1/accuracy of a month's row count.
_QUANTILE_ACCURACY = 2000


def coverage_by_month(model: FactorModel, events: DataFrame) -> DataFrame:
    """Count scored and cold-start (user, item or both) ratings per ``received_at`` month."""
    flagged = model.items.flag(events, "item_id", "has_item")
    flagged = model.users.flag(flagged, "user_id", "has_user")
    status = (
        when(col("has_user") & col("has_item"), "scored")
        .when(col("has_item"), "cold_user")
        .when(col("has_user"), "cold_item")
        .otherwise("cold_both")
    )
    month = utc_month("received_at").alias("month_start")
    counts = flagged.groupBy(month, status.alias("status")).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )
    monthly_total = F.sum("n_rows").over(Window.partitionBy("month_start"))
    return counts.withColumn("share", col("n_rows") / monthly_total)


def item_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute mean rating, mean prediction, RMSE and share of total squared error per item."""
    # count_distinct holds all of a task's user-item pairs, so scale partitions with the row count.
    limits = Limits.of(ratings.sparkSession)
    n_rows = ratings.count()
    n_partitions = max(limits.tasks_for(n_rows), n_rows // limits.task_rows)
    item_stats = materialize(
        model.predict_known(ratings)
        .repartition(n_partitions, *PAIR_KEYS)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_scored"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
            avg("prediction").alias("mean_prediction"),
            RMSE.of().alias("rmse"),
            SQUARED_ERROR.of().alias("squared_error"),
        )
    )
    total = item_stats.agg(F.sum("squared_error")).scalar()
    share = try_divide("squared_error", total)
    return item_stats.withColumn("error_share", share).drop("squared_error")


def activity_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute coverage and RMSE by user and item rating count, bucketed into power-of-ten bands.

    Band 0 is the subtotal over all users or all items.
    """
    power_of_ten = rpad(lit("1"), length(count("*").cast("string")), "0").cast("long")
    joined = ratings
    for side, vectors in (("user", model.users), ("item", model.items)):
        # Combine bands and vectors in one lookup table so the ratings are joined once per side.
        key = f"{side}_id"
        bands = ratings.groupBy(key).agg(power_of_ten.alias(f"{side}_band"))
        lookup = bands.join(vectors.rows.toDF(key, f"{side}_vector"), key, "left")
        joined = lookup_join(joined, lookup, key, profile=KeyProfile(ratings, key))
    return (
        joined.withColumn("prediction", dot("user_vector", "item_vector", model.rank))
        .cube("user_band", "item_band")
        .agg(
            count("*").alias("n_input"),
            count("prediction").alias("n_scored"),
            RMSE.of().alias("rmse"),
        )
        .fillna(0, ["user_band", "item_band"])
    )


def calibration_deciles(model: FactorModel, events: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings by prediction decile (decile 1 is the lowest)."""
    scored = model.predict_known(events).select("prediction", "event_id", "rating")
    ranked = with_position(scored, ["prediction", "event_id"], "position")
    decile = expr(f"1 + (10 * position) div {max(ranked.count(), 1)}").cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_rows"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
    )


def monthly_error_quantiles(
    model: FactorModel, events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate absolute error percentiles per ``received_at`` month using a mergeable sketch."""
    error = F.abs(col("prediction") - col("rating"))
    quantiles = percentile_approx(
        error, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        model.predict_known(events)
        .groupBy(utc_month("received_at").alias("month_start"))
        .agg(count("*").alias("n_scored"), quantiles.alias("quantiles"))
        .select(
            "month_start", "n_scored", explode(percentile_map).alias("pct", "abs_error")
        )
        .select("month_start", "pct", "n_scored", "abs_error")
    )
