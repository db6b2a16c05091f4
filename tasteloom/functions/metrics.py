"""Error metrics as aggregate expressions, so that several can be computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


@dataclass(frozen=True)
class Metric:
    """A named aggregate of actual and predicted ratings, with its optimization direction.

    For a row without a prediction, both arguments of ``aggregate`` are null.
    """

    name: str
    aggregate: Callable[[Column, Column], Column]
    larger_is_better: bool = False

    def of(self, prediction: Column | str = "prediction") -> Column:
        """Evaluate ``prediction`` against the ``rating`` column; null without predictions."""
        predicted = col(prediction) if isinstance(prediction, str) else prediction
        actual = when(predicted.isNotNull(), col("rating"))
        return when(count(predicted) > 0, self.aggregate(actual, predicted)).cast(
            "double"
        )

    def improves(self, value: float | None, baseline: float | None) -> bool:
        """Return whether ``value`` is strictly better than ``baseline``.

        None and NaN are never an improvement. Any other value improves on a missing baseline.
        """
        if value is None or math.isnan(value):
            return False
        return baseline is None or (
            value > baseline if self.larger_is_better else value < baseline
        )

    def best_index(self, values: Sequence[float | None]) -> int | None:
        """Return the index of the best value (the first on a tie), or None if all are missing."""
        best = None
        for index, value in enumerate(values):
            if self.improves(value, None if best is None else values[best]):
                best = index
        return best


def _squared_error(actual: Column, predicted: Column) -> Column:
    return F.pow(predicted - actual, 2)


def _r2(actual: Column, predicted: Column) -> Column:
    relative_mse = try_divide(avg(_squared_error(actual, predicted)), var_pop(actual))
    return when(F.max(actual) > F.min(actual), 1 - relative_mse)


def share_within(tolerance: float, name: str) -> Metric:
    """Build a metric for the fraction of predictions with absolute error at most ``tolerance``."""
    return Metric(
        name,
        lambda actual, predicted: avg(
            (F.abs(predicted - actual) <= tolerance).cast("int")
        ),
        larger_is_better=True,
    )


SQUARED_ERROR = Metric("squared_error", lambda a, p: F.sum(_squared_error(a, p)))
RMSE = Metric("rmse", lambda a, p: sqrt(avg(_squared_error(a, p))))
MAE = Metric("mae", lambda a, p: avg(F.abs(p - a)))
MAX_ERROR = Metric("max_error", lambda a, p: F.max(F.abs(p - a)))
R2 = Metric("r2", _r2, larger_is_better=True)
