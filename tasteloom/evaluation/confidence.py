"""Bootstrap confidence intervals for the difference in RMSE between two models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor

from tasteloom.functions.draws import uniform_draw
from tasteloom.functions.metrics import SQUARED_ERROR
from tasteloom.models.factors import FactorModel
from tasteloom.operators.splits import DEFAULT_SEED
from tasteloom.session import create_small_df

_MODELS = ("current", "prior")
_SCHEMA = "measure string, n_rows bigint, n_users bigint, estimate double, ci_low double, ci_high double"


def error_intervals(
    current: FactorModel,
    prior: FactorModel,
    ratings: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 4000,
    n_buckets: int = 8192,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each model's RMSE and their difference, with bootstrap confidence intervals.

    Only rows scored by both models are used. Errors are correlated within a user, so resampling is
    done at the user level. Users are pre-aggregated into at most ``n_buckets`` random buckets;
    resampling those gives the same variance at a cost independent of the data size. If there are
    no scored rows, the estimates and intervals are null.
    """
    scored = prior.predict_known(current.predict_known(ratings, "current"), "prior")
    buckets = (
        scored.groupBy("user_id")
        .agg(
            count("*").alias("n_rows"), *(SQUARED_ERROR.of(m).alias(m) for m in _MODELS)
        )
        .groupBy(floor(uniform_draw(f"pool:{seed}", "user_id") * n_buckets))
        .agg(count("*"), *map(F.sum, ("n_rows", *_MODELS)))
        .collect()
    )
    counts, estimates = (0, 0), [(None, None, None)] * 3
    if buckets:
        n_users = sum(bucket[1] for bucket in buckets)
        sums = np.array(sorted(buckets))[:, 2:]
        rng = np.random.default_rng(seed)
        resamples = [
            rng.choice(sums, len(sums)).sum(axis=0) for _ in range(n_resamples)
        ]
        tail = (1 - confidence_level) / 2
        ci_bounds = np.quantile(
            _measures(*np.transpose(resamples)), [tail, 1 - tail], axis=1
        )
        counts = (sum(bucket[2] for bucket in buckets), n_users)
        estimates = zip(_measures(*sums.sum(axis=0)), *ci_bounds)
    rows = [
        (name, *counts, *values) for name, values in zip((*_MODELS, "gap"), estimates)
    ]
    return create_small_df(ratings.sparkSession, rows, _SCHEMA)


def _measures(n_rows: np.ndarray, *squared_errors: np.ndarray) -> list[np.ndarray]:
    current_rmse, prior_rmse = np.sqrt(np.divide(squared_errors, n_rows))
    return [current_rmse, prior_rmse, current_rmse - prior_rmse]
