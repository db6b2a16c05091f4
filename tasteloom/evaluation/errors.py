"""Aggregate error metrics for a model or a table of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    raise_error,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tasteloom.functions.metrics import RMSE, SQUARED_ERROR, Metric
from tasteloom.functions.vectors import dot
from tasteloom.models.base import Model, Tester, plain_predictions
from tasteloom.models.factors import FactorModel
from tasteloom.operators.ordering import SortOrder, with_position
from tasteloom.operators.ratings import PAIR_KEYS


def error_totals(scored: DataFrame, metric: Metric = RMSE) -> DataFrame:
    """Return one row with the input count, scored count, total squared error and metric value."""
    return scored.agg(
        count("*").alias("n_input"),
        count("prediction").alias("n_scored"),
        SQUARED_ERROR.of().alias("squared_error"),
        metric.of().alias(metric.name),
    )


def evaluate(
    model: Model,
    ratings: DataFrame,
    metrics: Sequence[Metric] = (RMSE,),
    tester: Tester = plain_predictions,
) -> DataFrame:
    """Return one row per metric with its value and optimization direction, in a single pass."""
    structs = [
        struct(
            lit(metric.name).alias("metric"),
            metric.of().alias("metric_value"),
            lit(metric.larger_is_better).alias("larger_is_better"),
            count("prediction").alias("n_scored"),
        )
        for metric in metrics
    ]
    return (
        tester(model, ratings).agg(array(*structs).alias("rows")).select(inline("rows"))
    )


def evaluate_by(
    model: Model,
    ratings: DataFrame,
    group_col: str,
    metrics: Sequence[Metric] = (RMSE,),
    tester: Tester = plain_predictions,
) -> DataFrame:
    """Compute metrics on scored rows, grouped by a string column, plus an ``all`` total row."""
    scored = tester(model, ratings).filter(col("prediction").isNotNull())
    metric_exprs = [metric.of().alias(metric.name) for metric in metrics]
    totals = scored.rollup(group_col).agg(count("*").alias("n_rows"), *metric_exprs)
    return totals.fillna("all", [group_col])


def error_by_pair(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute error metrics for a table with one ``prediction`` per user-item pair.

    Ratings are pre-aggregated to a count, mean and variance per pair, which is enough to derive
    the squared error. This keeps the join one-to-one even when a pair has multiple ratings.
    """
    stats = ratings.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("spread"),
    )
    sse = F.sum(col("n") * (col("spread") + F.pow(col("mean") - col("prediction"), 2)))
    n_scored = F.sum(when(col("prediction").isNotNull(), col("n")))
    dup_error = raise_error(lit("A user-item pair has more than one prediction"))
    unique_pred = (
        when(count("*") == 1, F.max("prediction"))
        .otherwise(dup_error)
        .alias("prediction")
    )
    return stats.join(
        predictions.groupBy(*PAIR_KEYS).agg(unique_pred), PAIR_KEYS, "full"
    ).agg(
        zeroifnull(F.sum("n")).alias("n_input"),
        count("prediction").alias("n_predictions"),
        zeroifnull(n_scored).alias("n_scored"),
        sse.alias("squared_error"),
        sqrt(sse / n_scored).alias("rmse"),
    )


def pair_by_position(
    ratings: DataFrame, predictions: DataFrame, order: SortOrder
) -> DataFrame:
    """Left join ratings to predictions by row position in ``order``; unmatched rows get null."""
    actual = with_position(ratings, order, "position").select("position", "rating")
    predicted = with_position(predictions, order, "position").select(
        "position", "prediction"
    )
    return actual.join(predicted, "position", "left")


def error_by_position(
    ratings: DataFrame, predictions: DataFrame, order: SortOrder
) -> DataFrame:
    """Compute error metrics with rows joined by position instead of by id.

    One missing prediction shifts all later pairs, so use this only for inputs known to be aligned,
    or to reproduce metrics that were computed this way.
    """
    totals = error_totals(pair_by_position(ratings, predictions, order))
    return totals.withColumnsRenamed({"n_input": "n_actual", "n_scored": "n_paired"})


def training_objective(
    model: FactorModel, ratings: DataFrame, reg_param: float = 0.1
) -> DataFrame:
    """Compute the regularized ALS loss over the rows that the model can score.

    Each vector's L2 penalty is weighted by its rating count, equivalent to adding it once per row.
    """
    terms = model.with_vectors(ratings).select(
        "rating",
        dot("user_vector", "item_vector", model.rank).alias("prediction"),
        dot("user_vector", "user_vector", model.rank).alias("user_square"),
        dot("item_vector", "item_vector", model.rank).alias("item_square"),
    )
    totals = terms.agg(
        count("*").alias("n_scored"),
        SQUARED_ERROR.of().alias("squared_error"),
        (reg_param * F.sum("user_square")).alias("user_penalty"),
        (reg_param * F.sum("item_square")).alias("item_penalty"),
    ).fillna(0.0)
    objective = col("squared_error") + col("user_penalty") + col("item_penalty")
    return totals.withColumn("objective", objective)
