"""Model selection and blending on a shared set of ratings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, lit, struct, when

from tasteloom.functions.metrics import RMSE, Metric
from tasteloom.models.base import Model
from tasteloom.models.factors import FactorModel
from tasteloom.models.store import model_path, save_model
from tasteloom.operators.splits import split_by_time
from tasteloom.session import create_small_df

# Relative tolerance for treating predictions as constant or collinear up to rounding error.
# In either case the blend weights have no unique solution.
_NUMERICAL_TOLERANCE = 1e-12


def promote_best(
    candidates: Mapping[str, Model],
    ratings: DataFrame,
    base_path: str,
    metric: Metric = RMSE,
) -> DataFrame:
    """Save the best candidate to ``<base>/model`` and return one row of metrics per candidate.

    Selection uses only rows scored by every candidate, so none benefits from skipping hard rows.
    Ties go to the earlier candidate. If there are no common rows, no model is selected or saved.
    """
    names, scored = list(candidates), ratings
    columns = [f"prediction_{index}" for index in range(len(names))]
    for name, column in zip(names, columns):
        scored = candidates[name].predict(scored, column)
    is_common = reduce(and_, (col(column).isNotNull() for column in columns))

    def build_stats(column: str) -> Column:
        common = when(is_common, col(column))
        return struct(
            count(column), metric.of(column), count(common), metric.of(common)
        )

    stats = scored.agg(*map(build_stats, columns)).first()
    best_index = metric.best_index([row[-1] for row in stats])
    if best_index is not None:
        save_model(
            ratings.sparkSession, candidates[names[best_index]], model_path(base_path)
        )
    return create_small_df(
        ratings.sparkSession,
        [
            (name, *row, index == best_index)
            for index, (name, row) in enumerate(zip(names, stats))
        ],
        f"model string, n_scored bigint, own_{metric.name} double, "
        f"n_common bigint, common_{metric.name} double, chosen boolean",
    )


def blend_models(
    current: FactorModel, prior: FactorModel, events: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a linear blend of both models on ratings before ``cutoff`` and evaluate on the rest.

    The coefficients and blend RMSE are null if the regression has no unique solution.
    """
    train_df, test_df = (
        prior.predict_known(current.predict_known(split, "current"), "prior")
        for split in split_by_time(events, cutoff)
    )
    n_fit, *coefficients = _regress(train_df, "rating", "current", "prior")
    intercept, current_weight, prior_weight = (
        lit(c).cast("double") for c in coefficients
    )
    blend = intercept + current_weight * col("current") + prior_weight * col("prior")
    return test_df.agg(
        lit(n_fit).cast("long").alias("n_fit"),
        count("*").alias("n_test"),
        intercept.alias("intercept"),
        current_weight.alias("current_weight"),
        prior_weight.alias("prior_weight"),
        RMSE.of(blend).alias("blend_rmse"),
        RMSE.of("current").alias("current_rmse"),
        RMSE.of("prior").alias("prior_rmse"),
    )


def _regress(df: DataFrame, y: str, a: str, b: str) -> tuple:
    """Fit OLS from centered moments in one pass; return the row count, intercept and two slopes."""
    pairs = ((a, a), (b, b), (a, b), (a, y), (b, y))
    n, mean_y, mean_a, mean_b, aa, bb, ab, ay, by = df.agg(
        count("*"), avg(y), avg(a), avg(b), *(covar_pop(*pair) for pair in pairs)
    ).first()
    if n < 3:
        return n, None, None, None
    determinant = aa * bb - ab * ab
    is_constant = (
        aa <= (_NUMERICAL_TOLERANCE * mean_a) ** 2
        or bb <= (_NUMERICAL_TOLERANCE * mean_b) ** 2
    )
    if is_constant or determinant <= _NUMERICAL_TOLERANCE * aa * bb:
        return n, None, None, None
    slope_a = (ay * bb - by * ab) / determinant
    slope_b = (by * aa - ay * ab) / determinant
    return n, mean_y - slope_a * mean_a - slope_b * mean_b, slope_a, slope_b
