"""ALS hyperparameter tuning on held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession

from tasteloom.functions.metrics import RMSE, Metric
from tasteloom.limits import Limits
from tasteloom.models.als import Als
from tasteloom.models.als_input import AlsInput
from tasteloom.models.base import Model, Tester, plain_predictions
from tasteloom.models.factors import FactorModel
from tasteloom.operators.splits import DEFAULT_SEED, validation_split
from tasteloom.session import map_concurrently, materialize, create_small_df

_TRIALS_SCHEMA = (
    "grid_idx int, als_rank int, iterations int, reg_param double, "
    "validation_value double, chosen boolean"
)


def als_grid(
    ranks: Sequence[int], iterations: Sequence[int], reg_params: Sequence[float]
) -> tuple[Als, ...]:
    """Build the full parameter grid, with rank varying slowest and regularization fastest."""
    return tuple(Als(*params) for params in product(ranks, iterations, reg_params))


@dataclass(frozen=True)
class GridSearch:
    """A trainer that fits every grid configuration on the same split and returns the best model.

    Ties go to the earliest configuration. The best model is returned as fitted or, with ``refit``,
    retrained on both the training and validation rows. Up to ``parallel_fits`` fits run
    concurrently, but no more than are needed to saturate the cores. Configurations that differ only
    in iteration count are snapshots of a single fit, and large fits share their packed ratings.
    These optimizations do not affect the result.
    """

    grid: Sequence[Als]
    metric: Metric = RMSE
    tester: Tester = plain_predictions
    validation_share: float = 0.1
    refit: bool = False
    seed: int = DEFAULT_SEED
    parallel_fits: int = 8

    def __post_init__(self):
        if not self.grid:
            raise ValueError("The grid has no settings to try")

    def __call__(self, ratings: DataFrame) -> FactorModel:
        train, validation = validation_split(ratings, self.validation_share, self.seed)
        als_input, validation = AlsInput.of(train, reused=True), materialize(validation)

        runs: dict[Als, list[int]] = {}
        for index, config in enumerate(self.grid):
            runs.setdefault(replace(config, iterations=1), []).append(index)

        def evaluate(model: FactorModel) -> float | None:
            return self.tester(model, validation).agg(self.metric.of()).first()[0]

        def fit_and_evaluate(
            shared_input: AlsInput, run: Als
        ) -> list[tuple[int, FactorModel, float | None]]:
            iters_by_index = {index: self.grid[index].iterations for index in runs[run]}
            models = run.fit_stages(shared_input, sorted(set(iters_by_index.values())))
            return [
                (index, models[n], evaluate(models[n]))
                for index, n in iters_by_index.items()
            ]

        scores, best_model = [None] * len(self.grid), None
        max_blocks = max(config.blocks_for(als_input) for config in self.grid)
        parallelism = min(
            self.parallel_fits, Limits.of(ratings.sparkSession).jobs_at_once(max_blocks)
        )
        with als_input.packed_once() as shared_input:
            results = map_concurrently(
                ratings.sparkSession,
                partial(fit_and_evaluate, shared_input),
                runs,
                parallelism,
            )
            for index, model, score in chain.from_iterable(results):
                scores[index] = score
                if self.metric.best_index(scores) == index:
                    best_model = model
        best_index = self.metric.best_index(scores)
        if best_index is None:
            raise ValueError(
                "No setting could be judged: no validation row has fitted ids"
            )

        trials = [
            [
                index,
                config.rank,
                config.iterations,
                config.reg_param,
                score,
                index == best_index,
            ]
            for index, (config, score) in enumerate(zip(self.grid, scores))
        ]
        return (self.grid[best_index](ratings) if self.refit else best_model).noting(
            trials=trials
        )


def get_tuning_trials(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per tuning trial of a model. Also works for a saved and reloaded model."""
    return create_small_df(spark, model.notes.get("trials", []), _TRIALS_SCHEMA)
