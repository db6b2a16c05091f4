"""Cross-validation and backtesting: evaluate a trainer by refitting on subsets of the ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from tasteloom.functions.metrics import RMSE, Metric
from tasteloom.functions.times import add_months
from tasteloom.limits import Limits
from tasteloom.models.base import Trainer
from tasteloom.operators.splits import split_by_time, with_fold
from tasteloom.session import map_concurrently, materialize, create_small_df


def cross_validate(
    ratings: DataFrame, trainer: Trainer, n_folds: int = 5, metric: Metric = RMSE
) -> DataFrame:
    """Add each row's ``fold``, its out-of-fold ``prediction`` and the metric for that fold."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    folds_df = with_fold(ratings, n_folds)

    def evaluate_fold(fold: int) -> DataFrame:
        model = trainer(folds_df.filter(col("fold") != fold))
        predictions = materialize(model.predict(folds_df.filter(col("fold") == fold)))
        metric_value = predictions.agg(metric.of()).first()[0]
        return predictions.withColumn(
            f"fold_{metric.name}", lit(metric_value).cast("double")
        )

    parallelism = _max_concurrent_fits(ratings)
    results = map_concurrently(
        ratings.sparkSession, evaluate_fold, range(n_folds), parallelism
    )
    return reduce(DataFrame.union, results)


def backtest(
    events: DataFrame,
    trainer: Trainer,
    cutoffs: Sequence[date],
    horizon_months: int = 3,
) -> DataFrame:
    """For each cutoff, train on earlier events and test on the next ``horizon_months`` months.

    Returns one row per cutoff. The baseline predicts the training mean and is evaluated only on
    the rows that the model scores.
    """

    def evaluate(cutoff: date) -> tuple:
        train_df, future_df = split_by_time(events, cutoff)
        test_df = split_by_time(future_df, add_months(cutoff, horizon_months)).train
        n_train, train_mean = train_df.agg(count("*"), avg("rating")).first()
        baseline = when(col("prediction").isNotNull(), lit(train_mean).cast("double"))
        agg_exprs = (count("*"), count("prediction"), RMSE.of(baseline), RMSE.of())
        return (
            cutoff,
            n_train,
            *trainer(train_df).predict(test_df).agg(*agg_exprs).first(),
        )

    return create_small_df(
        events.sparkSession,
        list(
            map_concurrently(
                events.sparkSession, evaluate, cutoffs, _max_concurrent_fits(events)
            )
        ),
        "cutoff date, n_train bigint, n_test bigint, n_scored bigint, "
        "baseline_rmse double, rmse double",
    )


def _max_concurrent_fits(ratings: DataFrame) -> int:
    """Limit concurrency by input size, since each fit caches its own copy of the ratings."""
    limits = Limits.of(ratings.sparkSession)
    return limits.jobs_at_once(math.ceil(max(ratings.count(), 1) / limits.task_rows))
